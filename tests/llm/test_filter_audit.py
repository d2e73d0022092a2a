"""Figures of filter orders against running every order in plain Python."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
from marketpulse.llm import filter_audit as audit


def failures(row, rows):
    text = row.text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = row.doc_id is not None and any(o.doc_id is not None and o.doc_id < row.doc_id and (o.text or "") == text for o in rows)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}


def report(docs, labels):
    rows, want = docs.collect(), {}
    good = {r.doc_id for r in labels.collect() if r.quality == 1 and r.doc_id is not None}
    toxic = {r.doc_id for r in labels.collect() if r.toxic == 1 and r.doc_id is not None}
    parts = {}
    for r in rows:
        parts.setdefault(r.source or "", []).append((r.doc_id, failures(r, rows)))
    for part, members in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if m[1][f]]
                left = [m for m in left if not m[1][f]]
                shapley[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(m[1][f] for m in members) - len(gone),
                    sum(m[1][f] and sum(m[1].values()) == 1 for m in members),
                    sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone)]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    return want


def test_report_equals_running_every_order(spark, texts):
    varied = " ".join(f"word{i}" for i in range(60))
    more = [varied, varied + " #", varied.upper(), "same " * 60, varied, varied + "\x0b", varied, "SAME " * 60 + "|"]
    rows = [(t, i, [None, "", "a", "b"][i % 4], "extra") for i, t in enumerate(texts + more)]
    rows += [rows[-2], (varied, None, "a", None), (varied, 3, "b", None)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, source string, part string").repartition(4)
    labels = spark.createDataFrame([(i, [0, 1, None][i % 3], [1, 0][i % 2]) for i in range(0, 30)] + [(4, 1, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = audit.order_report(audit.survivors(audit.failed_filters(docs), labels)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == report(docs, labels)
    assert len(got) == 3 * 600


def test_no_documents(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = no_docs.withColumnRenamed("lang", "source")
    assert audit.order_report(audit.survivors(audit.failed_filters(docs), labels)).count() == 0


def test_positional_popcount():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 7, 1000):
        words = rng.integers(0, 2**32, n, dtype=np.uint64).astype(np.uint32)
        assert audit.positional_popcount(words).tolist() == [sum(int(w) >> b & 1 for w in words) for b in range(32)]
