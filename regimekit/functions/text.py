"""Text normalisation of identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.btrim(col, F.lit(" "))


def normalise_id(col: Column) -> Column:
    """Series or ticker id as the bronze layer keys it: space-stripped, upper-cased.

    A NULL id stays NULL.
    """
    return F.upper(strip_spaces(col))
