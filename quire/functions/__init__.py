"""Column expressions shared by the operators. All are built-in Spark SQL functions (JVM-side)."""

from quire.functions.text import (
    NAME_PATTERN,
    STOPWORDS,
    clean_token,
    decimal_number,
    is_heading,
    is_name_token,
    sentence_count,
    strip_unicode,
    token_count,
    tokens,
    whole_word_count,
)
from quire.functions.events import EVENT_FIELDS, event_time, utf8_text

__all__ = [
    "NAME_PATTERN",
    "STOPWORDS",
    "clean_token",
    "decimal_number",
    "is_heading",
    "is_name_token",
    "sentence_count",
    "strip_unicode",
    "token_count",
    "tokens",
    "whole_word_count",
    "EVENT_FIELDS",
    "event_time",
    "utf8_text",
]
