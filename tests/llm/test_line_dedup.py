"""Removed lines against comparing each line with all earlier ones."""

import random
import re

from marketpulse.llm import line_dedup


def brute(rows):
    seen, gone = [], {}
    for doc_id, text in sorted(r for r in rows if r[0] is not None and r[1] is not None):
        for i, line in enumerate(text.split("\n")):
            words = set(re.findall("[^\x20\x09-\x0D]+", line))
            if words:
                if any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                    gone.setdefault(doc_id, set()).add(i)
                seen.append(words)
    return gone


def test_lines_match_plain_search(spark, texts):
    rng = random.Random(11)
    base = [rng.choices([f"w{i}" for i in range(80)] + ["the"] * 20, k=rng.choice((1, 3, 5, 9, 20))) for _ in range(60)]
    rows = [(100 + d, "\n".join(" ".join(w if rng.random() < 0.95 else "new" for w in rng.choice(base)) for _ in range(rng.randrange(6))))
            for d in range(60)]
    rows += list(enumerate(texts))
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    gone = brute(rows)
    assert len(got) == len(rows)
    text_of = dict(rows)
    for r in got:
        text, out = text_of[r.doc_id], gone.get(r.doc_id, set())
        want = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in out)
        assert (r.text, r.n_removed) == (want, len(out))


def test_odd_tables(docs, no_docs):
    assert line_dedup.without_repeated_lines(docs).count() == docs.count()
    assert line_dedup.without_repeated_lines(no_docs).count() == 0
