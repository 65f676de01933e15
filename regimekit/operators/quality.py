"""Declarative data checks; a check passes when it returns no rows.

The report runs every not-null check of one relation in a single pass
(``count_if`` per column), and each unique or accepted-values check as one
grouped aggregate, so a large relation is read once for all its null checks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.operators.clean import CLEAN_INDICATORS_SQL
from regimekit.operators.decisions import REGIME_DECISIONS_SQL
from regimekit.operators.gold import REGIME_INPUTS_SQL
from regimekit.operators.signals import MONTHLY_SIGNALS_SQL
from regimekit.rules import DEFAULT_RULES, Rules

# DuckDB SQL stating the expected results (raw tables as views under their names).
CHECK_NOT_NULL_SQL = f"SELECT * FROM ({CLEAN_INDICATORS_SQL}) AS b WHERE indicator_id IS NULL"
CHECK_UNIQUE_SQL = """
SELECT indicator_id, count(*)::BIGINT AS n FROM seed_indicators
WHERE indicator_id IS NOT NULL GROUP BY indicator_id HAVING count(*) > 1
"""
CHECK_ACCEPTED_VALUES_SQL = """
SELECT interpretation, count(*)::BIGINT AS n FROM seed_indicators
WHERE interpretation IS NOT NULL
  AND interpretation NOT IN ('HIGHER_IS_RISKIER', 'LOWER_IS_RISKIER')
GROUP BY interpretation
"""


def _null_check_sql(model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS \"column\", 'not_null' AS \"check\", "
        f"count_if({column} IS NULL)::BIGINT AS failures FROM {model}"
    )


def _unique_check_sql(model: str, column: str) -> str:
    return (
        f"SELECT '{model}', '{column}', 'unique', (SELECT count(*) FROM (SELECT {column} "
        f"FROM {model} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1))::BIGINT"
    )


def _accepted_check_sql(model: str, column: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{model}', '{column}', 'accepted_values', (SELECT count(DISTINCT {column}) "
        f"FROM {model} WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}))::BIGINT"
    )


QUALITY_REPORT_SQL = f"""
WITH bronze AS ({CLEAN_INDICATORS_SQL}),
silver AS ({MONTHLY_SIGNALS_SQL}),
gold AS ({REGIME_INPUTS_SQL}),
decisions AS ({REGIME_DECISIONS_SQL}),
report AS (
{_null_check_sql("bronze", "indicator_id")}
UNION ALL {_null_check_sql("bronze", "observation_date")}
UNION ALL {_null_check_sql("bronze", "value")}
UNION ALL {_null_check_sql("silver", "indicator_id")}
UNION ALL {_null_check_sql("silver", "month")}
UNION ALL {_null_check_sql("gold", "month")}
UNION ALL {_unique_check_sql("gold", "month")}
UNION ALL {_null_check_sql("decisions", "month")}
UNION ALL {_unique_check_sql("decisions", "month")}
UNION ALL {_null_check_sql("decisions", "regime")}
UNION ALL {_accepted_check_sql("decisions", "regime", ("RISK_ON", "NEUTRAL", "RISK_OFF"))}
UNION ALL {_accepted_check_sql("decisions", "confidence", ("HIGH", "MEDIUM", "LOW"))}
)
SELECT *, failures = 0 AS passed FROM report
"""


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL; empty strings are not NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value of ``col`` held by more than one row, with its count ``n``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(
    df: DataFrame, col: str, values: list[str] | tuple[str, ...]
) -> DataFrame:
    """Each non-NULL value of ``col`` outside ``values``, with its count ``n``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


@dataclass(frozen=True)
class Check:
    """One declared data check: model, column, kind and accepted values."""
    model: str
    column: str
    check: str
    values: tuple[str, ...] = ()


def declared_checks(rules: Rules = DEFAULT_RULES) -> list[Check]:
    """The twelve checks declared on the four published layers."""
    return [
        Check("bronze", "indicator_id", "not_null"),
        Check("bronze", "observation_date", "not_null"),
        Check("bronze", "value", "not_null"),
        Check("silver", "indicator_id", "not_null"),
        Check("silver", "month", "not_null"),
        Check("gold", "month", "not_null"),
        Check("gold", "month", "unique"),
        Check("decisions", "month", "not_null"),
        Check("decisions", "month", "unique"),
        Check("decisions", "regime", "not_null"),
        Check("decisions", "regime", "accepted_values", rules.regimes),
        Check("decisions", "confidence", "accepted_values", rules.confidences),
    ]


def null_counts_from_profile(profile: DataFrame) -> DataFrame:
    """NULL counts of a relation's id, date and value, from its monthly profile.

    One row with columns ``indicator_id``, ``observation_date`` and
    ``value``. Exact: a group's month is NULL exactly when its rows' dates
    are, and ``n_rows - n_values`` counts its NULL values.
    """
    rows = F.col("n_rows")
    return profile.agg(
        F.coalesce(F.sum(F.when(F.col("indicator_id").isNull(), rows)), F.lit(0))
        .alias("indicator_id"),
        F.coalesce(F.sum(F.when(F.col("month").isNull(), rows)), F.lit(0))
        .alias("observation_date"),
        F.coalesce(F.sum(rows - F.col("n_values")), F.lit(0)).alias("value"),
    )


def _report_row(check: Check, failures) -> DataFrame:
    return failures.select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column"),
        F.lit(check.check).alias("check"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(
    relations: dict[str, DataFrame],
    checks: list[Check] | None = None,
    null_counts: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One row per check: model, column, check, failure count and pass flag.

    Failures count NULL rows (not-null), distinct repeated values (unique)
    or distinct values outside the list (accepted values). ``null_counts``
    may give, per model, a one-row table of NULL counts by column (see
    ``null_counts_from_profile``) to use instead of scanning that model.
    """
    checks = checks if checks is not None else declared_checks()
    null_counts = null_counts or {}
    parts: list[DataFrame] = []
    for model in dict.fromkeys(c.model for c in checks):
        df = relations.get(model)
        null_checks = [c for c in checks if c.model == model and c.check == "not_null"]
        if null_checks:
            if model in null_counts:
                counts = null_counts[model].select(
                    *[F.col(c.column).alias(f"c{i}") for i, c in enumerate(null_checks)]
                )
            else:
                counts = df.agg(
                    *[
                        F.count_if(F.col(c.column).isNull()).alias(f"c{i}")
                        for i, c in enumerate(null_checks)
                    ]
                )
            stacked = counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(c.model).alias("model"),
                                F.lit(c.column).alias("column"),
                                F.lit(c.check).alias("check"),
                                F.col(f"c{i}").cast("bigint").alias("failures"),
                            )
                            for i, c in enumerate(null_checks)
                        ]
                    )
                ).alias("r")
            ).select("r.*")
            parts.append(stacked)
        for c in checks:
            if c.model != model or c.check == "not_null":
                continue
            if c.check == "unique":
                violations = check_unique(df, c.column)
            elif c.check == "accepted_values":
                violations = check_accepted_values(df, c.column, c.values)
            else:
                raise ValueError(f"unknown check {c.check!r}")
            parts.append(_report_row(c, violations.agg(F.count(F.lit(1)).alias("failures"))))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("passed", F.col("failures") == 0)
