"""Column expressions over whole texts that several operations share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.filter(F.split(trimmed, SPACES), lambda w: w != "")


def matching(text: Column, other_characters: str) -> Column:
    """Characters left after removing those that ``other_characters`` (a regex) matches."""
    return F.char_length(F.regexp_replace(text, other_characters, "")).cast("long")
