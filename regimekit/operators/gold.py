"""Gold layer: one row per month of coverage, scores and headline readings.

All monthly measures are column expressions meant to share one ``agg`` over
``groupBy("month")``: the partial aggregate collapses each map task's rows to
one per month before the shuffle, and the exact distinct count groups by
(month, series) on the series partitioning the scored rows already have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.functions.numeric import round_half_up
from regimekit.operators.clean import CLEAN_INDICATORS_SQL
from regimekit.operators.scoring import scored_sql
from regimekit.operators.signals import drop_null_months
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.session import DEFAULT_AS_OF_SQL, DEFAULT_RUN_TS_SQL
from regimekit.timeutil import run_timestamp

# DuckDB SQL stating the expected results (raw tables as views under their
# names). Rounding goes through the shortest decimal text of the double, as
# Spark's does.


def round_sql(expr: str, scale: int = 2) -> str:
    """DuckDB rounding half away from zero on the shortest decimal text."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 18), {scale})::DOUBLE"


def _measures_sql(raw: str, as_of: str) -> str:
    return f"""
SELECT month,
       count(DISTINCT indicator_id)::BIGINT AS indicator_count,
       avg(risk_score) AS avg_risk_score,
       avg(CASE WHEN category = 'GROWTH' THEN risk_score END) AS growth_score,
       avg(CASE WHEN category = 'INFLATION' THEN risk_score END) AS inflation_score,
       avg(CASE WHEN category = 'RATES' THEN risk_score END) AS rates_score,
       avg(CASE WHEN category = 'CREDIT' THEN risk_score END) AS credit_score,
       max(CASE WHEN indicator_id = 'UNRATE' THEN current_value END) AS unemployment_rate,
       max(CASE WHEN indicator_id = 'CPIAUCSL' THEN yoy_change_pct END) AS cpi_yoy_change,
       max(CASE WHEN indicator_id = 'BAMLH0A0HYM2' THEN current_value END) AS credit_spread
FROM ({scored_sql(raw, as_of)}) AS scored
WHERE month IS NOT NULL
GROUP BY month
"""


_METRICS = (
    "avg_risk_score", "growth_score", "inflation_score", "rates_score", "credit_score",
    "unemployment_rate", "cpi_yoy_change", "credit_spread",
)


def regime_inputs_sql(
    raw: str = "fred_indicators",
    as_of: str = DEFAULT_AS_OF_SQL,
    run_ts: str = DEFAULT_RUN_TS_SQL,
) -> str:
    """DuckDB SQL of the gold table over relation ``raw``."""
    rounded = ",\n       ".join(f"{round_sql(m)} AS {m}" for m in _METRICS)
    return f"""
SELECT month, indicator_count,
       {rounded},
       {run_ts} AS calculated_at
FROM ({_measures_sql(raw, as_of)}) AS measures
"""


MONTHLY_MEASURES_SQL = _measures_sql("fred_indicators", DEFAULT_AS_OF_SQL)
INDICATOR_COVERAGE_SQL = f"SELECT month, indicator_count FROM ({MONTHLY_MEASURES_SQL}) AS m"
COMPOSITE_SCORE_SQL = f"SELECT month, avg_risk_score FROM ({MONTHLY_MEASURES_SQL}) AS m"
CATEGORY_SCORES_SQL = f"""
SELECT month, growth_score, inflation_score, rates_score, credit_score
FROM ({MONTHLY_MEASURES_SQL}) AS m
"""
HEADLINE_VALUES_SQL = f"""
SELECT month, unemployment_rate, cpi_yoy_change, credit_spread
FROM ({MONTHLY_MEASURES_SQL}) AS m
"""
ROUNDED_METRICS_SQL = (
    "SELECT month, "
    + ", ".join(f"{round_sql(m)} AS {m}" for m in _METRICS)
    + f" FROM ({MONTHLY_MEASURES_SQL}) AS m"
)
REGIME_INPUTS_SQL = regime_inputs_sql()
EXACT_INDICATOR_COVERAGE_SQL = f"""
SELECT date_trunc('month', observation_date)::DATE AS month,
       count(DISTINCT indicator_id)::BIGINT AS series_count
FROM ({CLEAN_INDICATORS_SQL}) AS clean
WHERE indicator_id IS NOT NULL
GROUP BY 1
"""

def coverage_measures() -> list[Column]:
    """Aggregate: distinct scored series of a month."""
    return [F.count_distinct("indicator_id").alias("indicator_count")]


def composite_measures() -> list[Column]:
    """Aggregate: mean risk score of a month."""
    return [F.avg("risk_score").alias("avg_risk_score")]


def category_measures(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Aggregates: mean risk score per pivoted category."""
    return [
        F.avg(F.when(F.col("category") == F.lit(value), F.col("risk_score"))).alias(name)
        for name, value in rules.categories
    ]


def headline_measures(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Aggregates: the headline readings of the named series."""
    return [
        F.max(F.when(F.col("indicator_id") == F.lit(series), F.col(column))).alias(name)
        for name, series, column in rules.headlines
    ]


def _monthly(scored: DataFrame, measures: list[Column]) -> DataFrame:
    return scored.groupBy("month").agg(*measures)


def indicator_coverage(scored: DataFrame) -> DataFrame:
    """Per month, the exact number of distinct scored series."""
    return _monthly(scored, coverage_measures())


def composite_score(scored: DataFrame) -> DataFrame:
    """Per month, the unweighted mean risk score over all scored rows."""
    return _monthly(scored, composite_measures())


def category_scores(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month, the mean risk score of each pivoted category; NULL when absent."""
    return _monthly(scored, category_measures(rules))


def headline_values(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month, the headline readings of the named series."""
    return _monthly(scored, headline_measures(rules))


def rounded_metrics(
    df: DataFrame, columns: list[str] | tuple[str, ...], scale: int = 2
) -> DataFrame:
    """Round the named columns half away from zero; other columns pass through."""
    wanted = set(columns)
    return df.select(
        *[
            round_half_up(F.col(name), scale).alias(name) if name in wanted else F.col(name)
            for name in df.columns
        ]
    )


def metric_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Names of the rounded gold metrics, in table order."""
    return (
        ["avg_risk_score"]
        + [name for name, _ in rules.categories]
        + [name for name, _, _ in rules.headlines]
    )


def monthly_measures(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All gold measures of a month in a single aggregation, unrounded."""
    return drop_null_months(
        _monthly(
            scored,
            coverage_measures()
            + composite_measures()
            + category_measures(rules)
            + headline_measures(rules),
        )
    )


def audit_stamps(
    df: DataFrame, name: str, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Add column ``name`` holding the run's timestamp on every row.

    Without ``run_ts`` one clock reading is taken for the whole query.
    """
    stamp = F.lit(run_timestamp(run_ts)) if run_ts is not None else F.current_timestamp()
    return df.withColumn(name, stamp)


def regime_inputs(
    scored: DataFrame,
    run_ts: dt.datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Gold model: one row per month with count, rounded scores and readings."""
    rounded = rounded_metrics(
        monthly_measures(scored, rules), metric_columns(rules), rules.round_scale
    )
    stamped = audit_stamps(rounded, "calculated_at", run_ts)
    columns = ["month", "indicator_count", *metric_columns(rules), "calculated_at"]
    return stamped.select(*columns)


def approx_indicator_coverage(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, an approximate count of distinct reporting series.

    HyperLogLog sketches merge map-side, so the shuffle carries one small
    sketch per month and task however many series report. The default
    relative standard deviation of 1% keeps estimates well inside 5%.
    """
    return (
        clean.where(F.col("indicator_id").isNotNull())
        .groupBy(F.trunc("observation_date", "month").alias("month"))
        .agg(F.approx_count_distinct("indicator_id", rsd).alias("approx_series_count"))
    )
