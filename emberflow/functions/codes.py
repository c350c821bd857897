"""Coded text columns: ``"code - label"`` values split into their parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer code: an optional minus, then ASCII digits, and nothing else.
# \A and \z anchor the whole text (Java's $ would also match before a final newline).
INTEGER_CODE_PATTERN = r"\A-?[0-9]+\z"


def code_part(col: Column | str, delimiter: str) -> Column:
    """Text before the first delimiter; the whole text when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit(delimiter), F.lit(1))


def label_part(col: Column | str, delimiter: str) -> Column:
    """Text between the first and second delimiter; '' when there is none.

    Text after a second delimiter is dropped and nothing is trimmed.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit(delimiter), F.lit(2))


def is_integer_code(col: Column | str) -> Column:
    """True when the code is an optional minus followed by digits only."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(INTEGER_CODE_PATTERN)


def integer_code(col: Column | str) -> Column:
    """The code as an int when it is an integer code, else NULL.

    The cast runs in ANSI mode, so a code beyond 32-bit range fails the job
    instead of silently becoming NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_integer_code(c), c.cast("int"))
