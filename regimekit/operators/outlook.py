"""Views across series: late months estimated, past periods compared, shared movements.

All start from monthly rows, of which a series has at most twelve a year.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regimekit.functions.classify import risk_score
from regimekit.functions.numeric import percent_change
from regimekit.operators.clean import CLEAN_INDICATORS_SQL
from regimekit.operators.scoring import RISK_SCORE_CASE_SQL, active_config
from regimekit.operators.signals import PERCENT_CHANGES_SQL, lagged_values, monthly_mean, monthly_mean_sql, percent_changes
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.session import DEFAULT_AS_OF_SQL
from regimekit.timeutil import months_before

# DuckDB SQL stating the expected results (raw tables as views under their names).

SIMILAR_PERIODS_SQL = f"""
WITH scores AS (
  SELECT indicator_id, month, avg(score) AS score FROM (
    SELECT c.indicator_id, c.month, {RISK_SCORE_CASE_SQL} AS score
    FROM ({PERCENT_CHANGES_SQL}) AS c JOIN seed_indicators AS s USING (indicator_id)
    WHERE s.is_active AND c.yoy_change_pct IS NOT NULL
  ) GROUP BY ALL
), bounds AS (SELECT date_trunc('month', {DEFAULT_AS_OF_SQL})::DATE AS run)
SELECT (p.month + to_months(datediff('month', l.month, run) - 1))::DATE AS end_month,
       avg(abs(p.score - l.score)) AS distance, count(*)::BIGINT AS pair_count
FROM bounds JOIN scores AS l ON l.month >= run - INTERVAL 12 MONTH AND l.month < run
JOIN scores AS p ON p.indicator_id = l.indicator_id
WHERE p.month + to_months(datediff('month', l.month, run) - 1) < run - INTERVAL 12 MONTH
GROUP BY 1
"""

_KNOWN_SQL = f"""(
  SELECT * FROM ({CLEAN_INDICATORS_SQL}) AS clean
  WHERE observation_date < date_trunc('month', {DEFAULT_AS_OF_SQL}) AND loaded_at < {DEFAULT_AS_OF_SQL}::TIMESTAMPTZ
)"""
LATE_MONTH_ESTIMATE_SQL = f"""
WITH monthly AS ({monthly_mean_sql(_KNOWN_SQL)}),
bounds AS (SELECT (date_trunc('month', {DEFAULT_AS_OF_SQL}) - INTERVAL 1 MONTH)::DATE AS late),
reported AS (SELECT indicator_id FROM monthly, bounds WHERE month = late),
changes AS (
  SELECT n.indicator_id, n.month, (n.current_value - p.current_value) / p.current_value * 100 AS change
  FROM monthly AS n JOIN monthly AS p
    ON p.indicator_id IS NOT DISTINCT FROM n.indicator_id AND p.month = n.month - INTERVAL 1 MONTH
  WHERE p.current_value <> 0
), common AS (
  SELECT month, median(change) AS common FROM changes AS c
  WHERE EXISTS (SELECT 1 FROM reported AS r WHERE r.indicator_id IS NOT DISTINCT FROM c.indicator_id) GROUP BY month
), fits AS (
  SELECT indicator_id, regr_slope(change, common) AS slope, regr_intercept(change, common) AS base
  FROM changes JOIN common USING (month), bounds WHERE month < late
  GROUP BY indicator_id HAVING count(*) >= 12 AND min(common) < max(common)
)
SELECT m.indicator_id, late AS month, m.current_value AS previous_value,
       m.current_value * (1 + (f.base + f.slope * (SELECT common FROM common WHERE month = late)) / 100) AS estimate
FROM bounds JOIN monthly AS m ON m.month = late - INTERVAL 1 MONTH
LEFT JOIN fits AS f ON f.indicator_id IS NOT DISTINCT FROM m.indicator_id
WHERE NOT EXISTS (SELECT 1 FROM reported AS r WHERE r.indicator_id IS NOT DISTINCT FROM m.indicator_id)
"""


def similar_periods(monthly: DataFrame, config: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How far the scores of each earlier year-long period lie from those of the latest one.

    The latest period is the twelve calendar months before the month of ``as_of``.
    Scores of the same series in the same place of both periods form a pair; a period
    without pairs is absent. A series with several active config rows has their mean.
    """
    run = as_of.replace(day=1)
    changes = percent_changes(lagged_values(monthly, rules), rules).where("yoy_change_pct is not null")
    scores = (
        changes.join(active_config(config).select("indicator_id", "interpretation"), "indicator_id")
        .groupBy("indicator_id", "month")
        .agg(F.avg(risk_score(F.col("yoy_change_pct"), F.col("interpretation"), rules)).alias("score"))
    )
    # Each series brings at most its twelve latest scores to its own earlier ones.
    latest = scores.where((F.col("month") >= months_before(run, 12)) & (F.col("month") < run)).select(
        "indicator_id", F.col("score").alias("latest"), F.months_between(F.lit(run), "month").cast("int").alias("left")
    )
    return (
        scores.join(latest, "indicator_id")
        .select(F.add_months("month", F.col("left") - 1).alias("end_month"), F.abs(F.col("score") - F.col("latest")).alias("apart"))
        .where(F.col("end_month") < months_before(run, 12))
        .groupBy("end_month").agg(F.avg("apart").alias("distance"), F.count("apart").alias("pair_count"))
    )


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: exact medians of groups that may be too large for one task.

    A sketch brackets each median; only the values inside the bracket, some four in
    a thousand, are then sorted. NULL values don't count.
    """
    given = rows.where(F.col(value).isNotNull())
    brackets = given.groupBy(key).agg(
        F.percentile_approx(value, [0.498, 0.502], 10_000).alias("bracket"), F.count(value).alias("n")
    )
    low, high = F.col("bracket")[0], F.col("bracket")[1]
    inside = F.when(F.col(value).between(low, high), F.col(value))
    found = given.join(brackets, key).groupBy(key, "n").agg(
        F.count(F.when(F.col(value) < low, 1)).alias("below"), F.sort_array(F.collect_list(inside)).alias("middle")
    )
    ranked = lambda rank: F.expr(f"middle[int({rank} - below)]")
    return found.select(key, ((ranked("(n - 1) div 2") + ranked("n div 2")) / 2).alias("median"))


def late_month_estimates(clean: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """An estimate of last month's mean for each series that has not reported it by ``as_of``.

    The median change of the series that did report is the common movement. A late
    series follows it along the line fitted to its own changes over all earlier
    months. ``estimate`` is NULL with fewer than twelve such months, with a common
    movement that never varies, or without one for last month.
    """
    run = as_of.replace(day=1)
    late, before = months_before(run, 1), months_before(run, 2)
    midnight = F.timestamp_seconds(F.lit((as_of - dt.date(1970, 1, 1)).days * 86400))
    known = clean.where((F.col("observation_date") < run) & (F.col("loaded_at") < midnight))
    series = Window.partitionBy("indicator_id")
    number = F.year("month") * 12 + F.month("month")
    previous = F.first("current_value").over(series.orderBy(number).rangeBetween(-1, -1))
    of_month = lambda month: F.max(F.when(F.col("month") == month, F.col("current_value"))).over(series)
    changes = monthly_mean(known, rules).select(
        "indicator_id", "month", percent_change(F.col("current_value"), previous, "null").alias("change"),
        of_month(late).isNotNull().alias("reported"), of_month(before).alias("previous_value"),
    )
    # One row per calendar month.
    common = exact_medians(changes.where("reported"), "month", "change").withColumnRenamed("median", "common")
    both = F.col("change").isNotNull() & F.col("common").isNotNull()
    y, x = F.when(both, F.col("change")), F.when(both, F.col("common"))
    fitted = (
        changes.where(~F.col("reported") & F.col("previous_value").isNotNull()).join(common, "month", "left")
        .groupBy("indicator_id", "previous_value").agg(
            F.count(y).alias("n"), F.min(x).alias("least"), F.max(x).alias("most"),
            F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("base"),
        )
    )
    line = F.col("base") + F.col("slope") * F.col("now")
    return fitted.withColumn("month", F.lit(late)).join(common.withColumnRenamed("common", "now"), "month", "left").select(
        "indicator_id", "month", "previous_value",
        F.when((F.col("n") >= 12) & (F.col("least") < F.col("most")), F.col("previous_value") * (1 + line / 100)).alias("estimate"),
    )


def common_factors(monthly: DataFrame, as_of: dt.date, factors: int = 3, months: int = 36, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The principal movements of all series' yearly changes in the ``months`` before that of ``as_of``.

    Each series is scaled to mean 0 and deviation 1 over the months it has; missing
    ones count as 0, and series without two different changes are left out. One row
    per factor and month; ``share`` is the part of all variance that it explains. A
    factor's sign makes the weights of the series add up to a positive number.
    """
    run = as_of.replace(day=1)
    calendar = [months_before(run, back) for back in range(months, 0, -1)]
    changes = percent_changes(lagged_values(monthly, rules), rules).where(
        F.col("month").between(calendar[0], calendar[-1]) & F.col("yoy_change_pct").isNotNull()
    )
    number = (F.months_between("month", F.lit(calendar[0]))).cast("int")
    rows = changes.groupBy("indicator_id").agg(
        F.collect_list(number).alias("at"), F.collect_list("yoy_change_pct").alias("changes"),
        F.min("yoy_change_pct").alias("least"), F.max("yoy_change_pct").alias("most"),
    ).where("least < most")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of products of each two months over the series of a task, and sums of each month."""
        total = np.zeros((months + 1, months))
        for batch in batches:
            for at, values in zip(batch.column("at").to_pylist(), batch.column("changes").to_pylist()):
                scaled = np.zeros(months)
                scaled[at] = (np.array(values) - np.mean(values)) / np.std(values)
                total[:months] += np.outer(scaled, scaled)
                total[months] += scaled
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    sums = rows.select("at", "changes").mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total"))
    # No more than months x (months + 1) numbers, however many series there are.
    table = np.zeros((months + 1) * months)
    for place, total in sums.collect():
        table[place] = total
    table = table.reshape(months + 1, months)
    strength, vectors = np.linalg.eigh(table[:months])
    found = []
    for factor in range(1, factors + 1):
        if strength[-factor] <= 1e-9 * max(1.0, strength[-1]):
            break  # no variance is left
        value = vectors[:, -factor] * np.sqrt(months)
        value *= -1 if value @ table[months] < 0 else 1
        share = float(strength[-factor] / np.trace(table[:months]))
        found += [(factor, month, float(v), share) for month, v in zip(calendar, value)]
    return monthly.sparkSession.createDataFrame(found, "factor int, month date, value double, share double")
