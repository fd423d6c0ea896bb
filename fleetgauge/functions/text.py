"""Normalise, match and parse payload text for packet inspection."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    url_decode,
    when,
)

_REQUEST_LINE_PATTERN = r"\A([A-Z]++) ([^ \r\n]++) HTTP/"
_UNDECODABLE_PERCENT_PATTERN = r"%(?![2-6][0-9A-Fa-f]|7[0-9A-Ea-e])"


def fold_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so that character offsets are preserved."""
    is_ascii = octet_length(text) == char_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether `text` contains the literal `substring`, ignoring case for ASCII letters only."""
    return text.rlike(f"(?i){re.escape(substring)}")


def decode_percent_escapes(text: Column) -> Column:
    """Decode the escapes %20 to %7E in a single pass, leaving other escapes and '+' unchanged."""
    escaped = regexp_replace(text, _UNDECODABLE_PERCENT_PATTERN, "%25")
    decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def request_method(payload: Column) -> Column:
    """Extract the method from a leading HTTP request line, or an empty string if there is none."""
    return regexp_extract(payload, _REQUEST_LINE_PATTERN, 1)


def request_target(payload: Column) -> Column:
    """Extract the target from a leading HTTP request line, or an empty string if there is none."""
    return regexp_extract(payload, _REQUEST_LINE_PATTERN, 2)
