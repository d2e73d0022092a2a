"""Feed checks on hand-worked rows, and against SQL over the table folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketpulse.operators import reconcile as R
from marketpulse.operators.running import as_of_join, running_totals
from marketpulse.plans import feeds
from tests.oracle import compare, duck


def at(hour, minute=0, second=0, day=3):
    return dt.datetime(2025, 3, day, hour, minute, second)


def test_as_of_join_takes_the_latest_row_across_buckets(spark):
    ticks = spark.createDataFrame([("A", at(9), 1, 10.0), ("A", at(9), 2, 11.0), ("A", at(12, 30), 3, 12.0), ("B", at(10), 4, 20.0),
                                   (None, at(9), 5, 1.0), ("A", None, 6, 99.0)], "symbol string, t timestamp, seq long, price double")
    asked = spark.createDataFrame([(1, "A", at(8, 59)), (2, "A", at(9)), (3, "A", at(11)), (4, "A", at(12, 29)), (5, "A", at(12, 30)),
                                   (6, "A", at(7, day=9)), (7, "C", at(9)), (8, None, at(10)), (9, "A", None)], "id long, symbol string, at timestamp")
    got = {r.id: r.match and r.match.price for r in as_of_join(asked, ticks, "symbol", "at", "t", ties=("seq",)).collect()}
    assert got == {1: None, 2: 11.0, 3: 11.0, 4: 11.0, 5: 12.0, 6: 12.0, 7: None, 8: None, 9: None}


def test_running_totals_carry_over_buckets(spark):
    rows = spark.createDataFrame([("a", b, i, i) for b in (-1, 0, 3) for i in range(4)] + [("b", 0, 0, None), (None, 5, 1, 7)],
                                 "k string, b int, i int, n long")
    got = running_totals(rows, ["k"], "b", ["i"], total=("sum", "n"), least=("min", "n"), most=("max", "n")).collect()
    assert sorted(r.total for r in got if r.k == "a") == [0, 1, 3, 6, 6, 7, 9, 12, 12, 13, 15, 18]
    assert {(r.least, r.most) for r in got if r.k == "a" and r.b > -1} == {(0, 3)}
    assert [(r.total, r.least) for r in got if r.k == "b"] == [(0, None)] and [r.total for r in got if r.k is None] == [7]


def test_sides_are_compared_by_their_newest_rows(spark):
    schema = "k string, n long, price double, volume long"
    left = spark.createDataFrame([("same", 1, 1.0, None), ("same", 0, 9.0, 9), ("other", 2, 1.0, None), ("left", 3, None, None)], schema)
    right = spark.createDataFrame([("same", 1, 1.0, None), ("other", 5, 1.0, 0), ("other", 4, 1.0, None), ("right", 1, 2.0, 2)], schema)
    got = {r.k: r for r in R.compare_sides(left, right, ["k"], ["price", "volume"], "n", "n").collect()}
    assert {k: r.status for k, r in got.items()} == {"same": "equal", "other": "differing", "left": "left_only", "right": "right_only"}
    assert got["other"].left.volume is None and got["other"].right.volume == 0 and got["right"].left is None


def test_restated_bars(spark):
    day, early, middle, late = dt.date(2025, 3, 3), at(1), at(2), at(3)
    rows = [("A", early, 1.0, 5), ("A", early, 1.0, 5), ("A", late, 2.0, 5),           # restated close
            ("B", early, 1.0, None), ("B", late, 1.0, 7),                              # a volume appeared
            ("C", early, 1.0, 5), ("C", middle, 2.0, 5), ("C", late, 1.0, 5),          # changed and changed back
            ("D", early, 1.0, 5),                                                      # fetched once
            ("E", early, 1.0, 9), ("E", early, 3.0, None), ("E", late, 3.0, 9),        # best values of one fetch
            ("F", early, 1.0, None), ("F", late, 1.0, None)]
    history = spark.createDataFrame([(s, "daily", day, f, c, v) for s, f, c, v in rows],
                                    "symbol string, interval string, bar_date date, fetched_at timestamp, close double, volume long")
    got = {r.symbol: (r.old_close, r.new_close, r.old_volume, r.new_volume) for r in R.restated(history).collect()}
    assert got == {"A": (1.0, 2.0, 5, 5), "B": (1.0, 1.0, None, 7)}


@pytest.mark.parametrize("name, folder", [("quote_tick_check", "sf0.01"), ("quote_tick_check", "odd"), ("feed_reconciliation", "sf0.01"),
                                          ("feed_reconciliation", "odd"), ("restated_history", "sf0.1")])
def test_queries_match_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(getattr(feeds, name)(spark, base), duck(base), getattr(feeds, f"{name.upper()}_SQL"))


def test_differing_ticks_are_written_with_both_sides(spark, sf001, scratch):
    counts = feeds.feed_reconciliation(spark, sf001, target=scratch)
    written = spark.read.parquet(f"{scratch}/differing_ticks")
    assert 0 < written.count() == counts.agg({"differing_ticks": "sum"}).first()[0]
    assert {"stream_price", "stored_price", "stream_ask", "stored_ask"} <= set(written.columns)
