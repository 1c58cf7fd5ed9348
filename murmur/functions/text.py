"""Scalar text, time and display functions, all built from Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space as Python's str.split() knows it: the Unicode White_Space
# characters plus the information separators U+001C to U+001F. The zero-width
# space U+200B is not white space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_NOT_WHITESPACE = "[^" + WHITESPACE_CLASS[1:]
# A piece between white space that holds '://'.
LINK = f"(?<!{_NOT_WHITESPACE}){_NOT_WHITESPACE}*?://{_NOT_WHITESPACE}*"

# ISO-8601 date-time: 'T' or space between date and time, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset (no offset means UTC).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Score thresholds of the sentiment label.
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """NULL to '', every white-space run to one space, trimmed.

    Case, punctuation, links and emoji are kept.
    """
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")),
                                   WHITESPACE_CLASS + "+", " "))


def strip_ws(c) -> Column:
    """Leading and trailing white space (the same class as clean_text) removed."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def word_count(c) -> Column:
    """Number of white-space separated words (0 for blank text)."""
    stripped = strip_ws(c)
    return F.when(stripped == "", F.lit(0)).otherwise(
        F.size(F.split(stripped, WHITESPACE_CLASS + "+")))


def distinct_words(c) -> Column:
    """Distinct runs of letters, marks and digits, lower-cased; links have none. Null for a null text."""
    bare = F.lower(F.regexp_replace(_col(c), LINK, " "))
    return F.array_distinct(F.regexp_extract_all(bare, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0))


def iso_timestamp(c) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; NULL when it is not one.

    Text without an offset is read as UTC whatever the session time zone.
    Impossible dates such as month 13 are rejected too.
    """
    s = _col(c)
    with_zone = F.when(s.rlike(r"(Z|[+-]\d{2}:\d{2})$"), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_DATETIME), F.try_to_timestamp(with_zone))


def is_iso_datetime(c) -> Column:
    """True when `c` is ISO-8601 date-time text that parses."""
    return F.coalesce(iso_timestamp(c).isNotNull(), F.lit(False))


def utc_wall(c) -> Column:
    """A timestamp shifted so that, read in the session's time zone, it shows
    the UTC wall clock: date and period functions on it give UTC values in
    any session."""
    return F.to_utc_timestamp(_col(c), F.current_timezone())


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(utc_wall(c))


def sentiment_label(score) -> Column:
    """positive from 0.05, negative up to -0.05, neutral between."""
    s = _col(score)
    return (F.when(s >= POSITIVE_AT, F.lit("positive"))
            .when(s <= NEGATIVE_AT, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def truncate_title(c, max_length: int = 60) -> Column:
    """Display title: at most `max_length` characters unchanged; longer ones
    are cut to `max_length`, then back to their last space if there is one,
    and end with '...'."""
    t = _col(c)
    head = F.substring(t, 1, max_length)
    cut = F.regexp_replace(head, r" [^ ]*$", "")
    return F.when(F.length(t) <= max_length, t).otherwise(F.concat(cut, F.lit("...")))


def format_count(c) -> Column:
    """Integer with a comma every three digits."""
    return F.format_number(_col(c), 0)


def format_pct(c) -> Column:
    """Percentage with one decimal and '%' (half-to-even on the binary value)."""
    return F.concat(F.format_number(_col(c), 1), F.lit("%"))


def format_score(c) -> Column:
    """Score with exactly three decimals."""
    return F.format_number(_col(c), 3)


def phrases_to_json(c) -> Column:
    """A phrase list as JSON text (NULL stays NULL)."""
    return F.to_json(_col(c))


def phrases_from_json(c) -> Column:
    """JSON text back to a phrase list; non-string elements become their JSON
    text and malformed input gives NULL."""
    return F.from_json(_col(c), "array<string>")
