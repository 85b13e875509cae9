"""Column functions over product and partner codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chapter(ncm: Column) -> Column:
    """Two-digit chapter (``co_sh2``) of an 8-digit product code."""
    return F.substring(ncm, 1, 2)


def heading(ncm: Column) -> Column:
    """Four-digit heading (``co_sh4``) of an 8-digit product code."""
    return F.substring(ncm, 1, 4)


def numeric_code(c: Column) -> Column:
    """The legacy loader's form of a code: digit-only text loses its leading zeros.

    ``'003'`` becomes ``'3'`` and ``'0000'`` becomes ``'0'``; any other text,
    and null, is unchanged.  Works for codes of any length.
    """
    stripped = F.regexp_replace(c, r"^0+", "")
    return F.when(c.rlike(r"^[0-9]+\z"), F.when(stripped == "", F.lit("0")).otherwise(stripped)).otherwise(c)


def file_year(src_file: Column) -> Column:
    """The four-digit year in a yearly file name such as ``EXP_2023.csv``."""
    return F.nullif(F.regexp_extract(src_file, r"_([0-9]{4})\.csv\z", 1), F.lit(""))
