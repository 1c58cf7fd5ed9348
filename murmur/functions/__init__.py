"""Column builders used by every job: cleaning, time parsing, labels, display text."""

from murmur.functions.text import (
    WHITESPACE_CLASS, clean_text, iso_timestamp, is_iso_datetime, sentiment_label,
    truncate_title, format_count, format_pct, format_score,
)
