"""Event-message column expressions: UTF-8 decoding, the fixed event schema and event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven event fields carried in each message's JSON value, in their fixed order.
EVENT_FIELDS = ("user_id", "article_id", "timestamp", "category", "location", "device_type", "session_id")

# The fixed event schema. String fields take JSON strings as they are and JSON numbers as their text;
# the timestamp is kept as a variant so a JSON number (epoch seconds) can be told from a string. A value is
# parsed as the first of two elements of an array, which shows whether it is one object and nothing more.
EVENT_SCHEMA = (
    "array<struct<user_id string, article_id string, timestamp variant, category string, location string, "
    "device_type string, session_id string>>"
)

JSON_OPTIONS = {"allowSingleQuotes": False, "allowNonNumericNumbers": False}

# ISO-8601 date and time with 'T' or a space, optional fraction and optional zone.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

# A timestamp holds microseconds in 64 bits.
_MAX_EPOCH_SECONDS = 9223372036853


def utf8_text(value: Column | str) -> Column:
    """Message bytes read as UTF-8, invalid sequences replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def event_time(ts: Column) -> Column:
    """Event time from the variant ``timestamp`` field.

    A JSON string is read as ISO-8601 (no zone means UTC); a JSON number is epoch seconds. Anything
    else, impossible dates included, gives NULL.
    """
    kind = F.schema_of_variant(ts)
    text = F.try_variant_get(ts, "$", "string")
    iso = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    from_text = F.when(text.rlike(ISO_TIMESTAMP), iso.try_cast("timestamp"))
    seconds = F.try_variant_get(ts, "$", "decimal(38,6)")
    from_number = F.when(F.abs(seconds) <= F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
    is_number = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    return F.when(kind == F.lit("STRING"), from_text).when(is_number, from_number)
