"""Column expressions for tokenizing and testing lines.

All of them are Spark built-ins, so they run inside whole-stage code
generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters and apostrophes.  Everything else
# (digits, '_', '-', white space, control characters, accented and non-Latin
# letters, emoji) separates words, and case is kept.
WORD_PATTERN = "[a-zA-Z']+"

# A blank line consists only of characters U+0000..U+0020 (the empty line
# included).  \A and \z anchor the whole string, so U+2028 is not a line end.
BLANK_PATTERN = r"\A[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line: Column | str) -> Column:
    """Array of the words of ``line``; null for a null line."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def is_blank(line: Column | str) -> Column:
    """True when ``line`` is not null and every character is U+0020 or below."""
    return _col(line).rlike(BLANK_PATTERN)


def format_pair(word: Column | str, count: Column | str) -> Column:
    """``word: count`` with a colon and one space."""
    return F.concat(_col(word), F.lit(": "), _col(count).cast("string"))


def word_length_key(word: Column | str) -> Column:
    """Length of ``word`` in characters as an unpadded decimal string."""
    return F.length(_col(word)).cast("string")


def ascii_lower(c: Column | str) -> Column:
    """Map A-Z to a-z and leave every other character alone."""
    return F.translate(_col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    Timestamps are absolute microseconds since the epoch, so whole days of
    them are UTC days; ``to_date`` would cut days in the session's zone.
    """
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """The Monday on or before the UTC date of a timestamp."""
    return F.date_sub(utc_day(ts), F.weekday(utc_day(ts)))


def utc_day_text(ts: Column | str) -> Column:
    """:func:`utc_day` as ``yyyy-MM-dd`` text."""
    return utc_day(ts).cast("string")
