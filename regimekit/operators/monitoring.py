"""Monitoring reports on the feed, its revisions and the decisions.

All are grouped aggregates or equi-joins: freshness reduces the bronze rows
to one row per series map-side before the shuffle, and transitions join each
decided month to the previous calendar month by key, so neither funnels a
table through a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions.numeric import percent_change
from regimekit.operators.clean import CLEAN_INDICATORS_SQL
from regimekit.operators.decisions import REGIME_DECISIONS_SQL
from regimekit.operators.scoring import active_config
from regimekit.session import DEFAULT_AS_OF_SQL

# DuckDB SQL stating the expected results (raw tables as views under their names).
SERIES_FRESHNESS_SQL = f"""
WITH latest AS (
  SELECT indicator_id, max(observation_date) AS last_observation_date,
         max(loaded_at) AS last_loaded_at, count(*)::BIGINT AS clean_rows
  FROM ({CLEAN_INDICATORS_SQL}) AS clean
  WHERE indicator_id IS NOT NULL
  GROUP BY indicator_id
)
SELECT c.indicator_id, c.category, l.last_observation_date, l.last_loaded_at,
       coalesce(l.clean_rows, 0)::BIGINT AS clean_rows,
       ({DEFAULT_AS_OF_SQL} - l.last_observation_date)::INTEGER AS days_behind
FROM (SELECT * FROM seed_indicators WHERE is_active) AS c
LEFT JOIN latest AS l ON c.indicator_id = l.indicator_id
"""

REGIME_TRANSITIONS_SQL = f"""
WITH d AS ({REGIME_DECISIONS_SQL})
SELECT cur.month, prev.regime AS previous_regime, cur.regime,
       prev.avg_risk_score AS previous_score, cur.avg_risk_score
FROM d AS cur
JOIN d AS prev ON prev.month = (cur.month - INTERVAL 1 MONTH)::DATE
WHERE prev.regime <> cur.regime
"""

OBSERVATION_REVISIONS_SQL = f"""
WITH days AS (
  SELECT indicator_id, observation_date,
         arg_min(value, (loaded_at, -value)) AS first_value, arg_max(value, (loaded_at, value)) AS latest_value,
         count(DISTINCT value) AS value_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM ({CLEAN_INDICATORS_SQL}) AS clean
  WHERE loaded_at IS NOT NULL
  GROUP BY indicator_id, observation_date
)
SELECT indicator_id, observation_date, first_value, latest_value,
       CASE WHEN first_value <> 0 THEN (latest_value - first_value) / first_value * 100 END AS revision_pct,
       value_count, first_loaded_at, last_loaded_at
FROM days WHERE value_count > 1
"""


def series_freshness(clean: DataFrame, config: DataFrame, as_of: dt.date) -> DataFrame:
    """Per active config row: latest clean observation and load, and days behind.

    A configured series that never reported has NULL dates and 0 rows. Ids
    match exactly, as in scoring, so a series configured under another
    spelling shows as never reporting.
    """
    latest = (
        clean.where(F.col("indicator_id").isNotNull())
        .groupBy("indicator_id")
        .agg(
            F.max("observation_date").alias("last_observation_date"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count(F.lit(1)).alias("clean_rows"),
        )
    )
    configured = active_config(config).select("indicator_id", "category")
    return configured.join(latest, "indicator_id", "left").select(
        "indicator_id",
        "category",
        "last_observation_date",
        "last_loaded_at",
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.datediff(F.lit(as_of), F.col("last_observation_date")).alias("days_behind"),
    )


def observation_revisions(clean: DataFrame) -> DataFrame:
    """Days of a series for which more than one value was ever loaded, with the first and the latest.

    Of values loaded at the same time the largest counts. ``revision_pct`` is NULL
    from a first value of 0, and 0 for a value that was changed and later restored.
    Rows without a load time are left out; a NULL id is a series of its own.
    """
    # Repeats of a value meet first, so a day that is loaded very often stays small.
    values = clean.where("loaded_at IS NOT NULL").groupBy("indicator_id", "observation_date", "value").agg(
        F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("last_at")
    )
    first = F.min(F.struct("first_at", (-F.col("value")).alias("least"), "value")).alias("first")
    latest = F.max(F.struct("last_at", "value")).alias("latest")
    return (
        values.groupBy("indicator_id", "observation_date").agg(first, latest, F.count("value").alias("value_count"))
        .where("value_count > 1")
        .select(
            "indicator_id", "observation_date", F.col("first.value").alias("first_value"), F.col("latest.value").alias("latest_value"),
            percent_change(F.col("latest.value"), F.col("first.value"), "null").alias("revision_pct"),
            "value_count", F.col("first.first_at").alias("first_loaded_at"), F.col("latest.last_at").alias("last_loaded_at"),
        )
    )


def regime_transitions(decisions: DataFrame) -> DataFrame:
    """Decided months whose regime differs from the previous calendar month's."""
    current = decisions.select("month", "regime", "avg_risk_score")
    previous = decisions.select(
        F.add_months(F.col("month"), 1).alias("month"),
        F.col("regime").alias("previous_regime"),
        F.col("avg_risk_score").alias("previous_score"),
    )
    return (
        current.join(previous, "month")
        .where(F.col("previous_regime") != F.col("regime"))
        .select("month", "previous_regime", "regime", "previous_score", "avg_risk_score")
    )
