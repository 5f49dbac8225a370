"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that tabular exports use for a missing value; after trimming, a cell
# equal to one of these is treated as null (the empty string included).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "<NA>", "#N/A"]


def clean_token(col: Column | str) -> Column:
    """Trim spaces; null when the result is a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.isNull() | t.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def trim_blank(col: Column | str) -> Column:
    """Trim spaces, tabs, carriage returns and newlines at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \t\r\n"))


def first_line(col: Column | str) -> Column:
    """Text up to the first newline, with trailing blanks removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(F.substring_index(c, "\n", 1))
