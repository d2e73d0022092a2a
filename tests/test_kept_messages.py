"""Nothing is lost: late partitions, restarts, other time zones, and values out of bounds.

All messages are made up for these tests; some payloads are deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys

from marketpulse.functions import timing
from marketpulse.operators import decode as D
from marketpulse.operators import quality as Q
from marketpulse.sources.tables import TICK_MESSAGES

UTC = dt.timezone.utc
ONCE = {"availableNow": True}


def message(msg_id, arrival, price=150.0, **more):
    body = {"symbol": "AB", "timestamp": "2025-03-03T15:00:00", "price": price, "volume": 5, "bid": 1.0, "ask": 2.0} | more
    return msg_id, msg_id % 2, arrival, bytearray(json.dumps(body).encode())


def land(spark, folder, rows):
    spark.createDataFrame(rows, TICK_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_bounds_are_utc_instants():
    assert timing.as_instant("2025-03-03 12:00:00") == dt.datetime(2025, 3, 3, 12, tzinfo=UTC)
    assert timing.as_instant(dt.date(2025, 3, 3)) == dt.datetime(2025, 3, 3, tzinfo=UTC)
    assert timing.window_ceil(timing.as_instant("2025-03-03 12:00:01"), "1 minute") == dt.datetime(2025, 3, 3, 12, 1, tzinfo=UTC)


def test_results_do_not_depend_on_the_local_zone(sf001):
    code = (
        "import sys; from pyspark.sql import SparkSession; from marketpulse.plans import serving\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.session.timeZone', 'UTC')"
        ".config('spark.sql.shuffle.partitions', '2').getOrCreate()\n"
        "rows = serving.volume_comparison(s, sys.argv[1], as_of='2025-03-28 16:00:00', lookback='2 hours')\n"
        "print('ROWS', sorted(map(tuple, rows.collect())))")
    shown = []
    for zone in ("UTC0", "XXX5"):
        done = subprocess.run([sys.executable, "-c", code, sf001], env=os.environ | {"TZ": zone}, capture_output=True, text=True,
                              cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        shown.append([x for x in done.stdout.splitlines() if x.startswith("ROWS")])
    assert shown[0] == shown[1] and len(shown[0][0]) > 10


def test_text_behind_the_object_is_not_json(spark):
    good = message(1, dt.datetime(2025, 3, 3, tzinfo=UTC))
    texts = [b"", b" junk", b"}", b", {}", b"  \n"]
    rows = [(i, 0, good[2], good[3] + t) for i, t in enumerate(texts)]
    rows.append((9, *message(9, good[2], volume=3.5)[1:]))
    got = {r.msg_id: (r.valid, r.reason) for r in D.validate_ticks(spark.createDataFrame(rows, TICK_MESSAGES)).collect()}
    assert got == {0: (True, None), 1: (False, "not_json"), 2: (False, "not_json"), 3: (False, "not_json"), 4: (True, None),
                   9: (False, "bad_type")}


def test_a_huge_price_is_rejected(spark):
    day = dt.date(2025, 3, 3)
    rows = [(day, "AB", 1e30, 2.0, 1.0, 1.5, 10, 0.5), (day, "CD", 1.005, 2.0, None, 1.5, 10, 0.5)]
    kept, rejected = Q.conform_summary(spark.createDataFrame(
        rows, "date date, symbol string, open_price double, high_price double, low_price double, close_price double, volume long, "
              "price_change_pct double"))
    assert [r.symbol for r in kept.collect()] == ["CD"]
    assert [(r.symbol, r.reason) for r in rejected.collect()] == [("AB", "overflow:open_price")]
