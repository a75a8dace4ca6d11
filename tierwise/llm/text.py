"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but a space and the control characters tab to carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def present(text: str | Column) -> Column:
    """The text, with a null read as an empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def single_spaced(text: str | Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(present(text), SPACE_CLASS + "+", " ")


def word_count(text: str | Column) -> Column:
    """Number of words; an empty or null text has none."""
    return F.regexp_count(present(text), F.lit(WORD)).cast("long")
