"""Decision layer: regime, confidence and rationale per gold month.

Everything here is a narrow projection over the gold table (one row per
month), so no step shuffles; only the ordered reports sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions import classify as rule_fns
from regimekit.operators.gold import REGIME_INPUTS_SQL, audit_stamps, regime_inputs_sql
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.session import DEFAULT_AS_OF_SQL, DEFAULT_RUN_TS_SQL

# DuckDB SQL stating the expected results (raw tables as views under their names).

REGIME_CASE_SQL = """
CASE WHEN avg_risk_score >= 0.5 THEN 'RISK_ON'
     WHEN avg_risk_score <= -1.0 THEN 'RISK_OFF' ELSE 'NEUTRAL' END
"""
CONFIDENCE_CASE_SQL = """
CASE WHEN abs(avg_risk_score) >= 1.5 THEN 'HIGH'
     WHEN abs(avg_risk_score) >= 0.75 THEN 'MEDIUM' ELSE 'LOW' END
"""


def _two_decimals_sql(expr: str) -> str:
    return f"printf('%.2f', ({expr}) + 0.0)"


RATIONALE_SQL = (
    f"'Regime: ' || ({REGIME_CASE_SQL})"
    f" || ' | Avg Score: ' || {_two_decimals_sql('avg_risk_score')}"
    f" || ' | Growth: ' || {_two_decimals_sql('coalesce(growth_score, 0.0)')}"
    f" || ' | Inflation: ' || {_two_decimals_sql('coalesce(inflation_score, 0.0)')}"
    f" || ' | Credit: ' || {_two_decimals_sql('coalesce(credit_score, 0.0)')}"
    f" || ' | Unemployment: ' || {_two_decimals_sql('unemployment_rate')}"
    f" || '% | Credit Spread: ' || {_two_decimals_sql('credit_spread')} || 'bps'"
)


def regime_decisions_sql(
    raw: str = "fred_indicators",
    as_of: str = DEFAULT_AS_OF_SQL,
    run_ts: str = DEFAULT_RUN_TS_SQL,
) -> str:
    """DuckDB SQL of the decision table over relation ``raw``."""
    return f"""
SELECT month, {REGIME_CASE_SQL} AS regime, {CONFIDENCE_CASE_SQL} AS confidence,
       avg_risk_score, growth_score, inflation_score, credit_score,
       unemployment_rate, credit_spread,
       {RATIONALE_SQL} AS rationale,
       {run_ts} AS decision_timestamp
FROM ({regime_inputs_sql(raw, as_of, run_ts)}) AS gold
WHERE month >= {as_of} - INTERVAL 60 MONTH
"""


RETAIN_DECISION_MONTHS_SQL = f"""
SELECT month, avg_risk_score, indicator_count FROM ({REGIME_INPUTS_SQL}) AS gold
WHERE month >= {DEFAULT_AS_OF_SQL} - INTERVAL 60 MONTH
"""
CLASSIFY_REGIME_SQL = (
    f"SELECT month, avg_risk_score, {REGIME_CASE_SQL} AS regime FROM ({REGIME_INPUTS_SQL}) AS g"
)
CLASSIFY_CONFIDENCE_SQL = (
    f"SELECT month, avg_risk_score, {CONFIDENCE_CASE_SQL} AS confidence "
    f"FROM ({REGIME_INPUTS_SQL}) AS g"
)
DECISION_RATIONALE_SQL = (
    f"SELECT month, {RATIONALE_SQL} AS rationale FROM ({REGIME_INPUTS_SQL}) AS g"
)
AUDIT_STAMPS_SQL = (
    f"SELECT month, {DEFAULT_RUN_TS_SQL} AS decision_timestamp FROM ({REGIME_INPUTS_SQL}) AS g"
)
DECISION_COLUMNS_SQL = f"""
SELECT month, avg_risk_score, growth_score, inflation_score, credit_score,
       unemployment_rate, credit_spread
FROM ({REGIME_INPUTS_SQL}) AS g
"""
REGIME_DECISIONS_SQL = regime_decisions_sql()
NEWEST_FIRST_SQL = f"SELECT * FROM ({REGIME_DECISIONS_SQL}) AS d ORDER BY month DESC"
LATEST_DECISIONS_SQL = f"""
SELECT month, regime, confidence, rationale FROM ({REGIME_DECISIONS_SQL}) AS d
ORDER BY month DESC LIMIT 3
"""

DECISION_COLUMNS = (
    "month",
    "regime",
    "confidence",
    "avg_risk_score",
    "growth_score",
    "inflation_score",
    "credit_score",
    "unemployment_rate",
    "credit_spread",
    "rationale",
    "decision_timestamp",
)


def retain_decision_months(
    gold: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Gold months on or after ``as_of`` minus ``decision_months``, compared as days."""
    cutoff = F.add_months(F.lit(as_of), -rules.decision_months)
    return gold.where(F.col("month") >= cutoff)


def _regime(rules: Rules):
    return rule_fns.classify_regime(F.col("avg_risk_score"), rules)


def _confidence(rules: Rules):
    return rule_fns.classify_confidence(F.col("avg_risk_score"), rules)


def _rationale(rules: Rules):
    return rule_fns.decision_rationale(
        _regime(rules),
        F.col("avg_risk_score"),
        F.col("growth_score"),
        F.col("inflation_score"),
        F.col("credit_score"),
        F.col("unemployment_rate"),
        F.col("credit_spread"),
        rules.round_scale,
    )


def classify_regime(gold: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Month, rounded composite score and its regime label."""
    return gold.select("month", "avg_risk_score", _regime(rules).alias("regime"))


def classify_confidence(gold: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Month, rounded composite score and its confidence label."""
    return gold.select("month", "avg_risk_score", _confidence(rules).alias("confidence"))


def decision_rationale(gold: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Month and its readable rationale."""
    return gold.select("month", _rationale(rules).alias("rationale"))


def decision_columns(gold: DataFrame) -> DataFrame:
    """The gold values the decision table keeps, in its column order."""
    return gold.select(
        "month",
        "avg_risk_score",
        "growth_score",
        "inflation_score",
        "credit_score",
        "unemployment_rate",
        "credit_spread",
    )


def regime_decisions(
    gold: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The decision table: one row per retained gold month."""
    kept = retain_decision_months(gold, as_of, rules)
    decided = kept.select(
        "month",
        _regime(rules).alias("regime"),
        _confidence(rules).alias("confidence"),
        "avg_risk_score",
        "growth_score",
        "inflation_score",
        "credit_score",
        "unemployment_rate",
        "credit_spread",
        _rationale(rules).alias("rationale"),
    )
    return audit_stamps(decided, "decision_timestamp", run_ts).select(*DECISION_COLUMNS)


def newest_first(df: DataFrame) -> DataFrame:
    """Rows ordered by month, newest first."""
    return df.orderBy(F.desc("month"))


def latest_decisions(decisions: DataFrame, n: int = 3) -> DataFrame:
    """Month, regime, confidence and rationale of the ``n`` newest months."""
    return (
        decisions.orderBy(F.desc("month"))
        .limit(n)
        .select("month", "regime", "confidence", "rationale")
    )
