"""Looking back on the decisions: what was known then, how assets did, what stood behind.

Observations are reduced to sums per series, month and month of load before
anything is joined, so replaying every past run costs one scan, not one per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions.numeric import exact_mean, exact_sum, percent_change
from regimekit.operators.clean import CLEAN_INDICATORS_SQL
from regimekit.operators.decisions import (
    CONFIDENCE_CASE_SQL,
    REGIME_CASE_SQL,
    REGIME_DECISIONS_SQL,
    classify_confidence,
    classify_regime,
    regime_decisions,
)
from regimekit.operators.gold import composite_score, regime_inputs, round_sql, rounded_metrics
from regimekit.operators.prices import PRICE_RETURNS_SQL
from regimekit.operators.scoring import RISK_SCORE_CASE_SQL, SCORED_SIGNALS_SQL, scored_signals
from regimekit.operators.signals import signals_from_monthly
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.session import DEFAULT_AS_OF_SQL

# DuckDB SQL stating the expected results (raw tables as views under their names).


def _replayed_sql(known: str) -> str:
    """Each month's composite score from a run that sees the clean rows matching ``known``."""
    return f"""
SELECT run AS month, {round_sql('avg(risk_score)')} AS avg_risk_score
FROM (
  SELECT run, {RISK_SCORE_CASE_SQL} AS risk_score
  FROM (
    SELECT *, (current_value - base) / base * 100 AS yoy_change_pct
    FROM (
      SELECT *, lag(current_value, 12) OVER (PARTITION BY run, indicator_id ORDER BY month) AS base
      FROM (
        SELECT r.run, c.indicator_id, date_trunc('month', c.observation_date)::DATE AS month,
               sum(c.value::DECIMAL(38, 15))::DOUBLE / count(*) AS current_value
        FROM runs AS r JOIN ({CLEAN_INDICATORS_SQL}) AS c
          ON c.observation_date < r.run_date AND {known}
        GROUP BY ALL
      )
    )
    WHERE month = run
  ) JOIN seed_indicators AS config USING (indicator_id)
  WHERE config.is_active
)
GROUP BY run
"""


POINT_IN_TIME_DECISIONS_SQL = f"""
WITH runs AS (
  SELECT DISTINCT date_trunc('month', observation_date)::DATE AS run,
         (date_trunc('month', observation_date) + INTERVAL 1 MONTH)::DATE AS run_date
  FROM fred_indicators
  WHERE date_trunc('month', observation_date) + INTERVAL 1 MONTH <= {DEFAULT_AS_OF_SQL}
), then_known AS ({_replayed_sql('c.loaded_at < r.run_date::TIMESTAMPTZ')}
), now_known AS ({_replayed_sql('true')}
), hindsight AS (
  SELECT month, {REGIME_CASE_SQL} AS hindsight_regime, avg_risk_score AS hindsight_score FROM now_known
)
SELECT month, (month + INTERVAL 1 MONTH)::DATE AS run_date, {REGIME_CASE_SQL} AS regime,
       {CONFIDENCE_CASE_SQL} AS confidence, avg_risk_score, hindsight_regime, hindsight_score
FROM then_known JOIN hindsight USING (month)
"""

REGIME_BACKTEST_SQL = f"""
SELECT d.regime, t.asset_class, count(DISTINCT d.month)::BIGINT AS month_count,
       count(*)::BIGINT AS return_count, avg(r.return_pct) AS mean_return_pct,
       stddev_samp(r.return_pct) AS volatility_pct, min(r.return_pct) AS worst_return_pct
FROM ({POINT_IN_TIME_DECISIONS_SQL}) AS d
JOIN ({PRICE_RETURNS_SQL}) AS r ON r.month = d.run_date AND r.return_pct IS NOT NULL
JOIN (SELECT DISTINCT ticker, asset_class FROM seed_tickers WHERE is_active) AS t
  ON t.ticker = r.ticker
GROUP BY d.regime, t.asset_class
"""

DECISION_LINEAGE_SQL = f"""
WITH behind AS (
  SELECT indicator_id, month, observation_count, last_loaded_at, sources,
         lag(month, 12) OVER (PARTITION BY indicator_id ORDER BY month) AS base_month
  FROM (
    SELECT indicator_id, date_trunc('month', observation_date)::DATE AS month,
           count(*)::BIGINT AS observation_count, max(loaded_at) AS last_loaded_at,
           coalesce(list_sort(list(DISTINCT source) FILTER (source IS NOT NULL)), []) AS sources
    FROM ({CLEAN_INDICATORS_SQL}) AS clean
    GROUP BY ALL
  )
)
SELECT s.month, d.regime, s.indicator_id, s.category, s.risk_score,
       s.risk_score / count(*) OVER (PARTITION BY s.month) AS contribution,
       b.base_month, b.observation_count, b.last_loaded_at, b.sources
FROM ({SCORED_SIGNALS_SQL}) AS s
JOIN ({REGIME_DECISIONS_SQL}) AS d ON d.month = s.month
JOIN behind AS b ON b.indicator_id = s.indicator_id AND b.month = s.month
"""


def _calls(months: DataFrame, config: DataFrame, rules: Rules) -> DataFrame:
    """``month, avg_risk_score`` from each series' ``current_value`` and yearly ``base``."""
    signals = months.select(
        "indicator_id", "month", "current_value",
        F.lit(None).cast("double").alias("mom_change_pct"),
        percent_change(F.col("current_value"), F.col("base"), rules.zero_base).alias("yoy_change_pct"),
    )
    scores = composite_score(scored_signals(signals, config, rules))
    return rounded_metrics(scores, ["avg_risk_score"], rules.round_scale)


def _known_then(clean: DataFrame, as_of: dt.date, rules: Rules) -> DataFrame:
    """Per series and month: its mean and yearly base as the run right after the month saw them.

    A month's values split by the first run that knew them. One array per
    series lists its months; it grows with the calendar, not with the rows.
    """
    lag = dict(rules.lags)["prev_12month_value"]
    month = F.trunc("observation_date", "month")
    day_loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    parts = (
        clean.where(F.col("loaded_at").isNotNull())
        .groupBy(
            "indicator_id", month.alias("month"),
            F.greatest(month, F.trunc(day_loaded, "month")).alias("known"),
        )
        .agg(exact_sum(F.col("value"), rules.mean_decimals).alias("total"), F.count("value").alias("n"))
        .where(F.add_months("known", 1) <= F.lit(as_of))
    )
    in_time = F.when(F.col("known") == F.col("month"), F.col("total") / F.col("n"))
    series = (
        parts.groupBy("indicator_id", "month")
        .agg(F.min("known").alias("known"), F.max(in_time).alias("current_value"))
        .groupBy("indicator_id")
        .agg(F.sort_array(F.collect_list(F.struct("month", "known", "current_value"))).alias("months"))
    )
    runs = series.select("indicator_id", F.expr(f"""
        inline(transform(filter(months, m -> m.known = m.month), run -> struct(
          run.month AS month, run.current_value AS current_value,
          try_element_at(filter(months, m -> m.month < run.month AND m.known <= run.month), -{lag}).month
            AS base_month)))
    """))
    same = (
        F.col("run.indicator_id").eqNullSafe(F.col("part.indicator_id"))
        & (F.col("run.base_month") == F.col("part.month"))
        & (F.col("part.known") <= F.col("run.month"))
    )
    return (
        runs.alias("run").join(parts.alias("part"), same, "left")
        .groupBy("run.indicator_id", "run.month", "run.current_value")
        .agg(F.when(F.sum("n") > 0, exact_sum(F.col("total"), rules.mean_decimals) / F.sum("n")).alias("base"))
    )


def point_in_time_decisions(
    clean: DataFrame, config: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every past monthly run replayed with only the observations loaded by then.

    Month M is decided on the first day of the next month (``run_date``, up to
    ``as_of``) from the rows loaded before that day, 00:00 UTC; rows without a
    load time are never known. ``hindsight_regime`` and ``hindsight_score`` are
    what all rows give for M. Later loads change only these two.
    """
    lag = dict(rules.lags)["prev_12month_value"]
    then = _calls(_known_then(clean, as_of, rules), config, rules)
    monthly = clean.groupBy("indicator_id", F.trunc("observation_date", "month").alias("month")).agg(
        exact_mean(F.col("value"), rules.mean_decimals).alias("current_value")
    )
    series = Window.partitionBy("indicator_id").orderBy("month")
    now = _calls(
        monthly.withColumn("base", F.lag("current_value", lag).over(series))
        .where(F.add_months("month", 1) <= F.lit(as_of)),
        config, rules,
    )
    hindsight = classify_regime(now, rules).select(
        "month", F.col("regime").alias("hindsight_regime"), F.col("avg_risk_score").alias("hindsight_score")
    )
    return (
        classify_regime(then, rules)
        .join(classify_confidence(then, rules).select("month", "confidence"), "month")
        .join(hindsight, "month")
        .select(
            "month", F.add_months("month", 1).alias("run_date"), "regime", "confidence",
            "avg_risk_score", "hindsight_regime", "hindsight_score",
        )
    )


def regime_backtest(decided: DataFrame, returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """How each asset class did in the month after every regime call.

    ``decided`` are point-in-time decisions and ``returns`` monthly price
    returns; a return counts once per distinct class of its active ticker.
    Volatility is the sample standard deviation, NULL for a single return.
    """
    classes = tickers.where("is_active").select("ticker", "asset_class").distinct()
    calls = decided.select("regime", F.col("month").alias("decided"), F.col("run_date").alias("month"))
    value = F.col("return_pct")
    return (
        returns.where(value.isNotNull()).join(calls, "month").join(classes, "ticker")
        .groupBy("regime", "asset_class")
        .agg(
            F.count_distinct("decided").alias("month_count"),
            F.count(value).alias("return_count"),
            F.avg(value).alias("mean_return_pct"),
            F.stddev_samp(value).alias("volatility_pct"),
            F.min(value).alias("worst_return_pct"),
        )
    )


def decision_lineage(
    clean: DataFrame, config: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For every decided month, each scored row's share in the score and the loads behind it.

    The contributions of a month add up to its unrounded composite score.
    ``base_month`` is the month that the yearly change compares with.
    """
    lag = dict(rules.lags)["prev_12month_value"]
    series = Window.partitionBy("indicator_id").orderBy("month")
    monthly = clean.groupBy("indicator_id", F.trunc("observation_date", "month").alias("month")).agg(
        exact_mean(F.col("value"), rules.mean_decimals).alias("current_value"),
        F.count(F.lit(1)).alias("observation_count"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
    behind = monthly.drop("current_value").withColumn("base_month", F.lag("month", lag).over(series))
    scored = scored_signals(
        signals_from_monthly(monthly.select("indicator_id", "month", "current_value"), as_of, rules),
        config, rules,
    )
    decided = regime_decisions(regime_inputs(scored, rules=rules), as_of, rules=rules).select("month", "regime")
    # One row per decided month, at most ``decision_months`` and the months ahead of the run.
    months = decided.join(scored.groupBy("month").agg(F.count("risk_score").alias("scored_rows")), "month")
    return (
        scored.join(months, "month").join(behind, ["indicator_id", "month"])
        .select(
            "month", "regime", "indicator_id", "category", "risk_score",
            (F.col("risk_score") / F.col("scored_rows")).alias("contribution"),
            "base_month", "observation_count", "last_loaded_at", "sources",
        )
    )
