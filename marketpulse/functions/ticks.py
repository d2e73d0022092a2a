"""Column expressions for reading tick messages.

Payloads are UTF-8 JSON objects. They are parsed once into Spark's VARIANT
type, which keeps each value's JSON type, so a price sent as the string
``"182.41"`` can be told apart from the number ``182.41`` without leaving the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six keys of a tick message, in message order.
TICK_KEYS = ("symbol", "timestamp", "price", "volume", "bid", "ask")

# Accepted tick time text: date, 'T' or one space, time, optional 1-6 digit fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def payload_text(payload: Column) -> Column:
    """The payload as text, NULL unless it is non-empty valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text) & (F.length(text) > 0), text)


def object_or_null(text: Column, parsed: Column) -> Column:
    """``parsed`` (the VARIANT of ``text``) when ``text`` is a JSON object, else NULL."""
    return F.when(text.rlike(r"^\s*\{") & parsed.isNotNull(), parsed)


def parse_as_element(text: Column) -> Column:
    """The text parsed as what an array holds; see :func:`only_element`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def only_element(text: Column, parsed: Column) -> Column:
    """The VARIANT of ``text`` if it is one JSON value and nothing else, else NULL; ``parsed`` is its :func:`parse_as_element`.

    The parser stops behind the first value of a text. As the only element of
    an array, a value with anything behind it is a syntax error or not alone,
    unless a bracket behind it closes the array first. An object followed by a
    bracket is therefore parsed again as a member of an object.
    """
    as_member = F.try_parse_json(F.concat(F.lit('{"_": '), text, F.lit("}")))
    alone = F.when(text.rlike(r"\}\s*\]"), as_member.isNotNull()).otherwise(F.lit(True))
    return F.when(F.variant_get(parsed, "$[1]", "variant").isNull() & alone, F.variant_get(parsed, "$[0]", "variant"))


def field(obj: Column, key: str) -> Column:
    """VARIANT value of ``key``: SQL NULL when absent, a JSON null when null."""
    return F.variant_get(obj, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value (``STRING``, ``BIGINT``, ``VOID`` ...)."""
    return F.schema_of_variant(value)


# The predicates below take the JSON type name computed by json_type, so a
# value's type is worked out once however many tests look at it.

def is_null_type(t: Column) -> Column:
    return t == "VOID"


def is_string_type(t: Column) -> Column:
    return t == "STRING"


def is_integer_type(t: Column) -> Column:
    """Whole numbers of up to 64 bits, written without a fraction (``3.0`` and longer numbers are decimals)."""
    return t.isin(*_INTEGER_TYPES)


def is_number_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def as_string(value: Column, t: Column) -> Column:
    return F.when(is_string_type(t), F.try_variant_get(value, "$", "string"))


def as_double(value: Column, t: Column) -> Column:
    return F.when(is_number_type(t), F.try_variant_get(value, "$", "double"))


def as_long(value: Column, t: Column) -> Column:
    return F.when(is_integer_type(t), F.try_variant_get(value, "$", "bigint"))


def parse_tick_time(text: Column) -> Column:
    """Tick time text read as UTC; NULL for any other form or an impossible date.

    The text is checked against the accepted form, then cast with a zone
    suffix appended, so the result does not depend on the session time zone.
    """
    normalized = F.concat(F.regexp_replace(text, "T", " "), F.lit("Z"))
    return F.when(text.rlike(TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def normalize_symbol(symbol: Column) -> Column:
    """Ticker as typed by a person or a producer: trimmed of blanks and tabs, upper case."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))
