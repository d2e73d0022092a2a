"""Near copies against comparing all pairs, and components against a search."""

import random
import re

import numpy as np
from marketpulse.llm import components, near_copies
from marketpulse.llm.components import connected_components
from pyspark.sql import functions as F


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} if words else set()


def groups(rows, k, percent):
    """Smallest reachable doc_id and number of other linked sets, by brute force."""
    sets = {i: shingles(t, k) for i, t in rows}
    root = {i: i for i in sets}
    links = {i: set() for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                ra, rb = find(a), find(b)
                root[max(ra, rb)] = min(ra, rb)
                if sets[a] != sets[b]:
                    links[a].add(frozenset(sets[b]))
                    links[b].add(frozenset(sets[a]))
    return {i: (len(sets[i]), find(i), len(links[i])) for i in sets}


def copies(rng, count):
    """Made-up texts: originals, and copies with a few words changed, dropped or added."""
    words = [f"w{i}" for i in range(300)] + ["The", "of"] * 40
    rows = []
    while len(rows) < count:
        text = rng.choices(words, k=rng.choice((2, 6, 12, 30, 90)))
        for _ in range(rng.choice((1, 1, 2, 12))):
            own = list(text)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append((len(rows), "  ".join(own + rng.choices(words, k=rng.choice((0, 0, 1))))))
    return rows


def check(spark, rows, k, percent):
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, n int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_copies.near_copies(docs, k, percent).collect()}
    assert got == groups(rows, k, percent)


def test_links_of_all_pairs(spark, texts, monkeypatch):
    rows = copies(random.Random(7), 260)
    rows += [(1000 + i, t) for i, t in enumerate(texts)]
    check(spark, rows, 3, 90)
    monkeypatch.setattr(near_copies, "BLOCK_ELEMENTS", 200)  # groups in several parts
    check(spark, rows, 5, 80)


def test_similar_sets_share_runs():
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        for _ in range(4000):
            common = int(rng.integers(3, 60))
            room = common * (100 - percent) // percent
            a = int(rng.integers(0, room + 1))
            values = rng.permutation(rng.integers(0, 2**63, common + room, np.uint64))
            x, y = np.sort(values[:common + a]), np.sort(np.r_[values[:common], values[common + a:]])
            if room:
                least = near_copies.shared_in_prefixes(min(len(x), len(y)))
                assert len(np.intersect1d(near_copies.runs(x, percent), near_copies.runs(y, percent))) >= least


def test_large_groups_are_split(spark, monkeypatch):
    """Made-up texts that hang together by chance: each shares a few words with the next one, and some have a near copy."""
    words = [f"w{i}" for i in range(6000)]
    rows = []
    for i in range(150):
        text = words[30 * i:30 * i + 60]
        rows += [(2 * i, " ".join(text))] + ([(2 * i + 1, " ".join(text[:-1] + ["new"]))] if i % 5 == 0 else [])
    monkeypatch.setattr(near_copies, "BLOCK_ELEMENTS", 300)
    groups = []
    split = near_copies._split
    monkeypatch.setattr(near_copies, "_split", lambda before, *rest: groups.extend([before, split(before, *rest)]) or groups[-1])
    check(spark, rows, 3, 90)
    before, after = (g.groupBy("component").count().agg({"count": "max"}).first()[0] for g in groups)
    assert before > 20 and after < before / 4


def test_only_needed_texts_are_shuffled(spark):
    """Of made-up texts, nearly all that are not asked for go before the merge."""
    texts = spark.range(-2000, 2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    nodes = spark.createDataFrame([(i, -i) for i in range(-2000, 2000, 7)], "id long, component long")
    found = near_copies._texts_of(nodes, texts)
    assert {tuple(r) for r in found.collect()} == {(i, -i, str(i)) for i in range(-2000, 2000, 7)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "bitmap" in plan and plan.count("Join") == 2


def test_one_of_each_group_stays(docs, no_docs):
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 1, 2, 3, 4} <= ids and not {5, 6, 7} & ids
    assert near_copies.without_near_copies(no_docs).count() == 0


def test_components_of_paths_and_stars(spark, monkeypatch):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300), (500, 139)]
    for nodes in (components.TASK_NODES, 20):  # in one task, and in rounds
        monkeypatch.setattr(components, "TASK_NODES", nodes)
        got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long").repartition(5)).collect()}
        assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {200: 200, 300: 200, 500: 100}
