"""Joining signals to the indicator config and scoring them.

The config holds one row per configured series, so it grows with the number
of series and has no size bound. The join is therefore a plain equi-join: the
signals arrive hash-partitioned by ``indicator_id`` from the window step, so
only the config side is exchanged, and adaptive execution turns the join into
a broadcast at runtime when the active config is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions.classify import risk_score
from regimekit.operators.signals import signals_sql
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.session import DEFAULT_AS_OF_SQL

# DuckDB SQL stating the expected results (raw tables as views under their names).

RISK_SCORE_CASE_SQL = """
CASE WHEN interpretation = 'HIGHER_IS_RISKIER' THEN
       CASE WHEN yoy_change_pct IS NULL THEN 1 WHEN yoy_change_pct > 10 THEN -2
            WHEN yoy_change_pct > 0 THEN -1 WHEN yoy_change_pct > -10 THEN 0 ELSE 1 END
     WHEN interpretation = 'LOWER_IS_RISKIER' THEN
       CASE WHEN yoy_change_pct IS NULL THEN 1 WHEN yoy_change_pct < -10 THEN -2
            WHEN yoy_change_pct < 0 THEN -1 WHEN yoy_change_pct < 10 THEN 0 ELSE 1 END
     ELSE 0 END::INTEGER
"""


def enriched_sql(raw: str = "fred_indicators", as_of: str = DEFAULT_AS_OF_SQL) -> str:
    """DuckDB SQL of the signals joined to active config rows."""
    return f"""
SELECT s.month, s.indicator_id, s.current_value, s.mom_change_pct, s.yoy_change_pct,
       c.category, c.interpretation
FROM ({signals_sql(raw, as_of)}) AS s
JOIN (SELECT * FROM seed_indicators WHERE is_active) AS c
  ON s.indicator_id = c.indicator_id
"""


def scored_sql(raw: str = "fred_indicators", as_of: str = DEFAULT_AS_OF_SQL) -> str:
    """DuckDB SQL of the scored signal rows."""
    return f"""
SELECT month, indicator_id, category, current_value, mom_change_pct, yoy_change_pct,
       {RISK_SCORE_CASE_SQL} AS risk_score
FROM ({enriched_sql(raw, as_of)}) AS e
"""


ENRICH_WITH_CONFIG_SQL = enriched_sql()
RISK_SCORE_SQL = f"""
SELECT month, indicator_id, interpretation, yoy_change_pct, {RISK_SCORE_CASE_SQL} AS risk_score
FROM ({ENRICH_WITH_CONFIG_SQL}) AS e
"""
SCORED_SIGNALS_SQL = scored_sql()
UNSCORED_SERIES_SQL = f"""
WITH per_series AS (
  SELECT indicator_id, count(*) AS signal_months
  FROM ({signals_sql()}) AS s GROUP BY indicator_id
), per_config AS (
  SELECT indicator_id, bool_or(coalesce(is_active, false)) AS any_active
  FROM seed_indicators WHERE indicator_id IS NOT NULL GROUP BY indicator_id
)
SELECT p.indicator_id,
       CASE WHEN c.any_active IS NOT NULL THEN 'inactive' ELSE 'unconfigured' END AS reason,
       p.signal_months
FROM per_series AS p LEFT JOIN per_config AS c ON p.indicator_id = c.indicator_id
WHERE NOT coalesce(c.any_active, false)
"""


def active_config(config: DataFrame) -> DataFrame:
    """Config rows whose ``is_active`` is true; NULL counts as inactive."""
    return config.where(F.col("is_active"))


def enrich_with_config(signals: DataFrame, config: DataFrame) -> DataFrame:
    """Attach category and polarity of every matching active config row.

    Ids match exactly (no trimming or case change), unmatched signals vanish
    and a config row repeated k times yields k rows.
    """
    active = active_config(config).select("indicator_id", "category", "interpretation")
    return signals.join(active, "indicator_id", "inner").select(
        "month",
        "indicator_id",
        "current_value",
        "mom_change_pct",
        "yoy_change_pct",
        "category",
        "interpretation",
    )


def risk_scores(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each enriched row's yearly change banded into its risk score."""
    return enriched.select(
        "month",
        "indicator_id",
        "interpretation",
        "yoy_change_pct",
        risk_score(F.col("yoy_change_pct"), F.col("interpretation"), rules).alias("risk_score"),
    )


def scored_signals(
    signals: DataFrame, config: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The gold model's row-level input: one scored row per (signal, active config row)."""
    return enrich_with_config(signals, config).select(
        "month",
        "indicator_id",
        "category",
        "current_value",
        "mom_change_pct",
        "yoy_change_pct",
        risk_score(F.col("yoy_change_pct"), F.col("interpretation"), rules).alias("risk_score"),
    )


def unscored_series(signals: DataFrame, config: DataFrame) -> DataFrame:
    """Series with signals that no active config row matches, and why.

    ``inactive`` when a config row carries exactly that id but none is
    active, else ``unconfigured``. Both sides are reduced to one row per id
    before the join.
    """
    per_series = signals.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("signal_months"))
    per_config_id = config.where(F.col("indicator_id").isNotNull()).groupBy("indicator_id").agg(
        F.max(F.coalesce(F.col("is_active"), F.lit(False))).alias("any_active")
    )
    joined = per_series.join(per_config_id, "indicator_id", "left")
    return joined.where(~F.coalesce(F.col("any_active"), F.lit(False))).select(
        "indicator_id",
        F.when(F.col("any_active").isNotNull(), F.lit("inactive"))
        .otherwise(F.lit("unconfigured"))
        .alias("reason"),
        "signal_months",
    )
