"""Monthly means without the pattern that returns every calendar year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.operators.signals import MONTHLY_MEAN_SQL

# DuckDB SQL stating the expected result (raw tables as views under their names).

SEASONALLY_ADJUSTED_SQL = f"""
WITH monthly AS (
  SELECT *, (year(month) * 12 + month(month))::BIGINT AS n FROM ({MONTHLY_MEAN_SQL}) AS m
), trended AS (
  SELECT m.indicator_id, m.month, m.current_value,
         CASE WHEN count(o.n) = 13 THEN sum(o.current_value * CASE WHEN abs(o.n - m.n) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
  FROM monthly AS m JOIN monthly AS o
    ON o.indicator_id IS NOT DISTINCT FROM m.indicator_id AND o.n BETWEEN m.n - 6 AND m.n + 6
  GROUP BY m.indicator_id, m.month, m.current_value
), medians AS (
  SELECT indicator_id, month(month) AS calendar_month, median(current_value - trend) AS usual
  FROM trended WHERE trend IS NOT NULL GROUP BY ALL
), means AS (
  SELECT indicator_id, avg(usual) AS level FROM medians GROUP BY ALL HAVING count(*) = 12
)
SELECT t.indicator_id, t.month, t.current_value, t.trend, s.usual - a.level AS seasonal,
       t.current_value - (s.usual - a.level) AS adjusted_value
FROM trended AS t
LEFT JOIN means AS a ON a.indicator_id IS NOT DISTINCT FROM t.indicator_id
LEFT JOIN medians AS s
  ON s.indicator_id IS NOT DISTINCT FROM t.indicator_id AND s.calendar_month = month(t.month)
"""


def with_trend(monthly: DataFrame) -> DataFrame:
    """Add ``trend``: the mean of a year around each month, the outermost of 13 months counting half.

    NULL unless all 13 calendar months have a value.
    """
    number = F.year("month") * 12 + F.month("month")
    series = Window.partitionBy("indicator_id").orderBy(number)
    value = lambda first, last: F.sum("current_value").over(series.rangeBetween(first, last))
    inner, outer = value(-5, 5), value(-6, -6) + value(6, 6)
    complete = F.count("current_value").over(series.rangeBetween(-6, 6)) == 13
    return monthly.withColumn("trend", F.when(complete, (inner + outer / 2) / 12))


def seasonally_adjusted(monthly: DataFrame) -> DataFrame:
    """Each monthly mean with its trend, its seasonal part and the value without that part.

    The seasonal part is the median distance from the trend in that calendar month,
    less the mean of the series' twelve medians. Both it and ``adjusted_value`` are
    NULL for series that lack one of the twelve. A NULL id is a series of its own.
    """
    trended = with_trend(monthly)
    medians = (
        trended.where("trend is not null")
        .groupBy("indicator_id", F.month("month").alias("calendar_month"))
        .agg(F.median(F.col("current_value") - F.col("trend")).alias("usual"))
    )
    patterns = medians.groupBy(F.col("indicator_id").alias("series")).agg(
        F.avg("usual").alias("level"), F.map_from_entries(F.collect_list(F.struct("calendar_month", "usual"))).alias("usual")
    ).where(F.size("usual") == 12)
    seasonal = F.col("usual")[F.month("month")] - F.col("level")
    return (
        trended.join(patterns, F.col("indicator_id").eqNullSafe(F.col("series")), "left")
        .withColumn("seasonal", seasonal)
        .select(
            "indicator_id", "month", "current_value", "trend", "seasonal",
            (F.col("current_value") - F.col("seasonal")).alias("adjusted_value"),
        )
    )
