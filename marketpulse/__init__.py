"""marketpulse: market tick analytics on Spark.

Batch and streaming jobs over stock ticks: decoding and validating raw tick
messages, windowed bar statistics, daily/weekly/monthly OHLCV bars, z-score and
Isolation Forest anomalies, a random-forest price model, keyed table upserts and
retention, and the queries behind dashboards and extracts.

Every operator is a plain function from DataFrames to DataFrames, so it composes
with ``DataFrame.transform`` and runs unchanged on a laptop or a cluster.
"""

__version__ = "0.1.0"
