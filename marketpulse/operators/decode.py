"""Decoding of raw inputs into ticks and summary bars.

* :func:`decode_ticks` is the lenient decode used by the streaming bars: every
  message stays, unreadable parts become NULL.
* :func:`validate_ticks` is the strict decode used before a tick is stored:
  a message is either valid or rejected with the first reason that applies.
* :func:`normalize_quotes` turns landed vendor quote responses into ticks.
* :func:`normalize_history` names downloaded history bars and adds percent
  change.

All of it is column expressions over one parse of each payload, so a message
is parsed once, on the executor that reads it, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import numbers as N
from ..functions import ticks as J

# Rejection reasons, in the order they are tested.
REASONS = ("not_json", "missing_key", "bad_timestamp", "bad_type")


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with ``_obj`` (the payload as a VARIANT object, or NULL) and,
    per key, its VARIANT value ``_v_<key>`` and JSON type name ``_t_<key>``.

    Each step is its own projection: an expression used several times later
    (the text, the parse, a value's type) is then computed once per message.
    """
    df = messages.withColumn("_text", J.payload_text(F.col("payload")))
    df = df.withColumn("_array", J.parse_as_element(F.col("_text")))
    df = df.withColumn("_parsed", J.only_element(F.col("_text"), F.col("_array")))
    df = df.withColumn("_obj", J.object_or_null(F.col("_text"), F.col("_parsed")))
    df = df.withColumns({f"_v_{k}": J.field(F.col("_obj"), k) for k in J.TICK_KEYS})
    return df.withColumns({f"_t_{k}": J.json_type(F.col(f"_v_{k}")) for k in J.TICK_KEYS})


def _fields(df: DataFrame):
    v = {k: F.col(f"_v_{k}") for k in J.TICK_KEYS}
    t = {k: F.col(f"_t_{k}") for k in J.TICK_KEYS}
    return v, t


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Lenient decode: one row per message with the six typed fields and event_time.

    A field is NULL when its key is missing, null or of the wrong JSON type;
    all six are NULL when the payload is not a UTF-8 JSON object. Symbols and
    timestamp text are kept exactly as sent.
    """
    df = _parsed(messages)
    v, t = _fields(df)
    out = df.select(
        "msg_id",
        "arrival_time",
        J.as_string(v["symbol"], t["symbol"]).alias("symbol"),
        J.as_string(v["timestamp"], t["timestamp"]).alias("timestamp"),
        J.as_double(v["price"], t["price"]).alias("price"),
        J.as_long(v["volume"], t["volume"]).alias("volume"),
        J.as_double(v["bid"], t["bid"]).alias("bid"),
        J.as_double(v["ask"], t["ask"]).alias("ask"),
    )
    return out.withColumn("event_time", J.parse_tick_time(F.col("timestamp")))


def _classified(messages: DataFrame, *keep: str) -> DataFrame:
    df = _parsed(messages)
    v, t = _fields(df)
    missing = None
    for k in J.TICK_KEYS:
        m = v[k].isNull()
        missing = m if missing is None else (missing | m)
    measure_ok = None
    for k in ("price", "bid", "ask"):
        ok = J.is_number_type(t[k]) | J.is_null_type(t[k])
        measure_ok = ok if measure_ok is None else (measure_ok & ok)
    types_ok = (J.is_string_type(t["symbol"]) & measure_ok
                & (J.is_integer_type(t["volume"]) | J.is_null_type(t["volume"])))
    df = df.withColumn("_event_time", J.parse_tick_time(J.as_string(v["timestamp"], t["timestamp"])))
    reason = (F.when(F.col("_obj").isNull(), F.lit("not_json"))
              .when(missing, F.lit("missing_key"))
              .when(F.col("_event_time").isNull(), F.lit("bad_timestamp"))
              .when(~types_ok, F.lit("bad_type")))
    df = df.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return df.select(
        "msg_id",
        *keep,
        "payload",
        valid.alias("valid"),
        "reason",
        F.when(valid, J.as_string(v["symbol"], t["symbol"])).alias("symbol"),
        F.when(valid, F.col("_event_time")).alias("event_time"),
        F.when(valid, J.as_double(v["price"], t["price"])).alias("price"),
        F.when(valid, J.as_long(v["volume"], t["volume"])).alias("volume"),
        F.when(valid, J.as_double(v["bid"], t["bid"])).alias("bid"),
        F.when(valid, J.as_double(v["ask"], t["ask"])).alias("ask"),
    )


def validate_ticks(messages: DataFrame) -> DataFrame:
    """Strict decode: one row per distinct msg_id, valid or rejected with a reason.

    Reasons, first that applies: ``not_json``, ``missing_key``,
    ``bad_timestamp``, ``bad_type``. An explicit null measure is valid. A volume
    is a whole number of up to 64 bits, written without a fraction. An object that
    repeats a key says two things at once and counts as ``not_json``.
    Rejected rows carry NULL fields. Replayed copies of a message are
    identical, so any one of them stands for the message; the deduplication
    runs after decoding so that the shuffle carries the small decoded row, not
    the payload.
    """
    out = _classified(messages).drop("payload")
    return out.dropDuplicates(["msg_id"])


def landing_verdicts(messages: DataFrame) -> DataFrame:
    """One row per msg_id: a valid tick as the raw table stores it, or a reject with its payload and reason.

    ``landed_at`` is the arrival time.
    """
    rows = _classified(messages, "arrival_time").select(
        "msg_id", "valid", J.normalize_symbol(F.col("symbol")).alias("symbol"), "event_time",
        "price", "volume", "bid", "ask", F.col("arrival_time").alias("landed_at"),
        "reason", F.when(~F.col("valid"), F.col("payload")).alias("payload"))
    return rows.dropDuplicates(["msg_id"])


def landing_ticks(messages: DataFrame) -> DataFrame:
    """The valid ticks of :func:`landing_verdicts`.

    Rejects are dropped after the duplicates: a filter right behind the decoding
    would be moved below it and decode every message twice.
    """
    return landing_verdicts(messages).where("valid").drop("valid", "reason", "payload")


def timed_verdicts(messages: DataFrame) -> DataFrame:
    """Every delivered message with its partition, arrival, event time and whether :func:`validate_ticks` accepts it."""
    return _classified(messages, "stream_partition", "arrival_time").select(
        "msg_id", "stream_partition", "arrival_time", "event_time", "valid")


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages with msg_id, payload and reason, one row per msg_id."""
    df = _classified(messages.select("msg_id", "payload"))
    verdicts = df.select("msg_id", F.when(~F.col("valid"), F.col("payload")).alias("payload"), "reason")
    return verdicts.dropDuplicates(["msg_id"]).where(F.col("reason").isNotNull())


# Vendor quote keys for price, volume, bid and ask.
DEFAULT_QUOTE_KEYS = {
    "price": "05. price",
    "volume": "06. volume",
    "bid": "08. bid price",
    "ask": "09. ask price",
}

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DIGITS_TEXT = r"^[0-9]+$"


def normalize_quotes(quotes: DataFrame, keys: dict[str, str] | None = None) -> DataFrame:
    """Landed quote responses to ticks stamped with their fetch time.

    A quote is kept only when its body is a JSON object whose price, volume,
    bid and ask values are all present and convert: prices as decimal
    numbers, volume as a whole number written with digits only, both without
    blanks around them. The symbol is the one that was asked for, not the one in
    the body. Quotes are not deduplicated.
    """
    keys = {**DEFAULT_QUOTE_KEYS, **(keys or {})}
    df = quotes.withColumn("_array", J.parse_as_element(F.col("body")))
    df = df.withColumn("_object", J.object_or_null(F.col("body"), J.only_element(F.col("body"), F.col("_array"))))
    df = df.withColumn("_m", F.try_variant_get("_object", "$", "map<string,string>"))
    raw = {k: F.col("_m").getItem(keys[k]) for k in ("price", "volume", "bid", "ask")}

    def decimal(text):
        return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))

    out = df.select(
        "quote_id",
        "symbol",
        F.col("fetched_at").alias("event_time"),
        decimal(raw["price"]).alias("price"),
        F.when(raw["volume"].rlike(_DIGITS_TEXT), raw["volume"].try_cast("bigint")).alias("volume"),
        decimal(raw["bid"]).alias("bid"),
        decimal(raw["ask"]).alias("ask"),
    )
    return out.dropna(subset=["price", "volume", "bid", "ask"])


HISTORY_INTERVALS = ("daily", "weekly", "monthly")


def summary_columns(bars: DataFrame) -> DataFrame:
    """History bars named as summary rows, with the unrounded percent change."""
    return bars.select(
        F.col("bar_date").alias("date"),
        "symbol",
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        "volume",
        N.pct_change(F.col("open"), F.col("close")).alias("price_change_pct"),
    )


def check_interval(interval: str) -> str:
    if interval not in HISTORY_INTERVALS:
        raise ValueError(
            f"interval must be one of {', '.join(HISTORY_INTERVALS)}, not {interval!r}")
    return interval


def normalize_history(history: DataFrame, interval: str = "daily") -> DataFrame:
    """Downloaded bars of one interval as summary rows (all fetches kept)."""
    check_interval(interval)
    return summary_columns(history.where(F.col("interval") == interval))
