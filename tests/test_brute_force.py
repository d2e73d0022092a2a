"""Operators without a convenient SQL form, checked against brute force in Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from marketpulse.operators import alerts as AL


def _pearson(xs, ys):
    n = len(xs)
    if n < 2:
        return None
    mx, my = sum(xs) / n, sum(ys) / n
    vx = sum((x - mx) ** 2 for x in xs)
    vy = sum((y - my) ** 2 for y in ys)
    if vx == 0 or vy == 0:
        return None
    return sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(vx * vy)


def test_price_alerts_match_pairwise_brute_force(spark):
    base = dt.datetime(2025, 3, 3, 10)
    ticks = [("AB", base + dt.timedelta(seconds=i), p) for i, p in
             enumerate([10.0, 12.5, 9.0, 12.5, 15.0, None, 8.99, 10.0])]
    ticks += [("CD", base, 1.0)]
    # Made-up preferences for the test, with odd limit texts.
    prefs = [(1, 7, " ab ", "12.5", "9"), (2, 7, "Ab", "1e3", "$120"), (3, None, "ab", " 10 ", ""),
             (4, 9, "cd", "0.5", None), (5, 9, "zz", "1", "100"), (6, 8, "ab", "-1", "abc")]
    t = spark.createDataFrame(ticks, "symbol string, event_time timestamp, price double")
    p = spark.createDataFrame(prefs, "id bigint, user_id bigint, symbol string, "
                                     "alert_price_above string, alert_price_below string")
    got = {(r.preference_id, r.side): r for r in AL.price_alerts(p, t).collect()}
    import re
    want = {}
    for pid, uid, sym, above, below in prefs:
        for side, lim in (("above", above), ("below", below)):
            text = (lim or "").strip()
            if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
                continue
            limit = float(text)
            hits = [(et, pr) for s, et, pr in ticks if s == sym.strip().upper() and pr is not None
                    and (pr > limit if side == "above" else pr < limit)]
            if hits:
                want[(pid, side)] = (min(hits), len(hits))
    assert got.keys() == want.keys()
    for k, ((et, pr), n) in want.items():
        assert (got[k].first_event_time, got[k].first_price, got[k].crossing_ticks) == (et, pr, n)
