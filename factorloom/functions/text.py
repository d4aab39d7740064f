"""Regex patterns for numbers in text sources, and expressions for parsing lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, split

# Patterns for numbers, integers and labels in text files. Only ASCII digits match.
NUMBER = r"[+-]?[0-9]{1,20}(?:\.[0-9]*)?(?:[eE][+-]?[0-9]{1,2})?"
INTEGER = r"[0-9]{1,9}"
LABEL = r"[01]"


def padded(pattern: str) -> str:
    """Wrap the pattern to allow leading and trailing spaces."""
    return f" *+(?:{pattern}) *+"


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire string matches the pattern; a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def words(text: Column) -> Column:
    """Split on spaces and drop empty tokens."""
    return array_remove(split(text, " "), "")
