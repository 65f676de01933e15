"""Observations far outside the usual range of their series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quartiles come from quantile sketches that are built per task and merged, so no
# series is sorted. Their rank is right to 1 part in ACCURACY of the series' values.
ACCURACY = 1000


def usual_ranges(clean: DataFrame, width: float = 3.0) -> DataFrame:
    """``series, low, high``: the quartiles of each series, ``width`` interquartile ranges further out."""
    quartiles = F.percentile_approx("value", [0.25, 0.75], ACCURACY)
    first, third = F.col("quartiles")[0], F.col("quartiles")[1]
    return clean.groupBy(F.col("indicator_id").alias("series")).agg(quartiles.alias("quartiles")).select(
        "series", (first - width * (third - first)).alias("low"), (third + width * (third - first)).alias("high")
    )


def outlier_observations(clean: DataFrame, width: float = 3.0) -> DataFrame:
    """Clean observations outside the usual range of their series, unchanged and with repeats.

    The range includes both its ends. A NULL id is a series of its own. A series
    of any size shuffles one sketch per task; its rows are joined with one range.
    """
    same = F.col("indicator_id").eqNullSafe(F.col("series"))
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    return clean.join(usual_ranges(clean, width), same).where(outside).select(clean.columns)
