r"""Text column expressions: tokens, name tests, whole-word counts and sentence counts.

Patterns end with ``\z`` (the very end of the text): in Java regular expressions ``$`` also matches
before a final line terminator such as U+2028, which would let 'Maren\u2028' pass as a name.

Tokens are the pieces between runs of ASCII white space (space, tab, LF, VT, FF, CR) with punctuation
attached. A leading or trailing run gives an empty piece at that end and empty text is one empty token,
so '' has 1 token and ' a b ' has 4. Java's ``\s`` without the Unicode flag is exactly that set, and
``split`` with limit -1 keeps the empty pieces. No-break spaces do not split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEPARATOR = r"\s+"

# A name-like token: one ASCII capital followed by one or more ASCII lower-case letters.
NAME_PATTERN = r"^[A-Z][a-z]+\z"

# Capitalised words that are not names (case-sensitive), in alphabetical order.
STOPWORDS = (
    "A", "An", "And", "As", "At", "But", "By", "For", "From", "He", "His", "I", "In", "It", "Not",
    "Of", "On", "She", "So", "That", "The", "Then", "There", "They", "This", "To", "We", "With",
    "You", "Your",
)

# Unicode White_Space, as used for stripping book lines.
_WHITE = r"\p{IsWhite_Space}"

# A chapter heading: 'chapter' in any case, white space, then a digit, at the start of a stripped line.
# Leading white space is allowed, so the test gives the same answer on the raw line.
HEADING_PATTERN = r"(?iU)^\p{IsWhite_Space}*chapter\s+\d"

# A decimal number: optional sign, digits with an optional fraction, and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of whitespace-separated tokens of ``text`` (NULL for NULL text)."""
    return F.split(_col(text), TOKEN_SEPARATOR, -1)


def token_count(text: Column | str) -> Column:
    """Number of tokens in ``text`` as an int; NULL for NULL text."""
    t = _col(text)
    return F.when(t.isNotNull(), F.size(tokens(t)))


def is_name_token(word: Column | str, stopwords=STOPWORDS) -> Column:
    """True for capitalised tokens that are not stopwords."""
    w = _col(word)
    return w.rlike(NAME_PATTERN) & ~w.isin(list(stopwords))


def clean_token(word: Column | str) -> Column:
    """The token with every character outside A-Z, a-z, 0-9 and underscore removed."""
    return F.regexp_replace(_col(word), r"[^A-Za-z0-9_]", "")


def _quote_regex(term: str) -> str:
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def whole_word_count(text: Column | str, term: str) -> Column:
    """Case-sensitive occurrences of the literal ``term`` not touching a Unicode letter, digit or '_'."""
    pattern = r"(?<![\p{L}\p{Nd}_])" + _quote_regex(term) + r"(?![\p{L}\p{Nd}_])"
    return F.regexp_count(_col(text), F.lit(pattern))


def sentence_count(text: Column | str) -> Column:
    """Number of '.', '!' and '?' characters plus one; NULL for NULL text."""
    return F.regexp_count(_col(text), F.lit(r"[.!?]")) + F.lit(1)


def strip_unicode(line: Column | str) -> Column:
    """``line`` without leading and trailing Unicode white space."""
    return F.regexp_replace(_col(line), f"^{_WHITE}+|{_WHITE}+\\z", "")


def is_heading(line: Column | str) -> Column:
    """True when a line, once stripped, starts a chapter ('Chapter 12', '  CHAPTER\\t3: Title', ...)."""
    return _col(line).rlike(HEADING_PATTERN)


def decimal_number(s: Column | str) -> Column:
    """The trimmed string as a double when it reads as a decimal number, else NULL."""
    trimmed = strip_unicode(s)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
