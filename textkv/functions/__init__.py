"""Scalar Column expressions: tokenizing, blank tests, formatting and file naming."""
from textkv.functions.text import (BLANK_PATTERN, WORD_PATTERN, ascii_lower, format_pair,
                                   is_blank, utc_day, utc_day_text, word_length_key,
                                   words)

__all__ = ["BLANK_PATTERN", "WORD_PATTERN", "ascii_lower",
           "format_pair", "is_blank",
           "utc_day", "utc_day_text", "word_length_key", "words"]
