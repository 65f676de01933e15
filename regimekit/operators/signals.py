"""Silver layer: monthly resampling, lags, changes and rolling means per series.

Plan shape: the mean is a grouped aggregate whose partial step runs before
the shuffle, so even a series holding a third of all rows reaches the
exchange as one row per (series, month, map task). The windows then run on
monthly rows only, at most twelve a year per series, hash-partitioned by
series; all window columns share one ordering and one Window node.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions.numeric import exact_mean, percent_change
from regimekit.operators.clean import clean_indicators_sql
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.session import DEFAULT_AS_OF_SQL

# DuckDB SQL stating the expected results (raw tables as views under their names).


def monthly_mean_sql(raw: str = "fred_indicators") -> str:
    """DuckDB SQL of the monthly means over relation ``raw``."""
    return f"""
SELECT indicator_id, date_trunc('month', observation_date)::DATE AS month,
       sum(value::DECIMAL(38, 15))::DOUBLE / count(*) AS current_value
FROM ({clean_indicators_sql(raw)}) AS clean
GROUP BY indicator_id, date_trunc('month', observation_date)::DATE
"""


def lagged_values_sql(raw: str = "fred_indicators") -> str:
    """DuckDB SQL of the monthly means with their row lags."""
    return f"""
SELECT indicator_id, month, current_value,
       lag(current_value, 1) OVER w AS prev_month_value,
       lag(current_value, 3) OVER w AS prev_3month_value,
       lag(current_value, 12) OVER w AS prev_12month_value
FROM ({monthly_mean_sql(raw)}) AS monthly
WINDOW w AS (PARTITION BY indicator_id ORDER BY month)
"""


def signals_sql(raw: str = "fred_indicators", as_of: str = DEFAULT_AS_OF_SQL) -> str:
    """DuckDB SQL of the silver model over relation ``raw``."""
    return f"""
SELECT indicator_id, month, current_value,
       (current_value - prev_month_value) / prev_month_value * 100 AS mom_change_pct,
       (current_value - prev_3month_value) / prev_3month_value * 100 AS qoq_change_pct,
       (current_value - prev_12month_value) / prev_12month_value * 100 AS yoy_change_pct,
       rolling_3month_avg
FROM (
  SELECT *,
         avg(current_value) OVER (PARTITION BY indicator_id ORDER BY month
                                  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
           AS rolling_3month_avg
  FROM ({lagged_values_sql(raw)}) AS lagged
) AS windowed
WHERE month >= {as_of} - INTERVAL 36 MONTH
"""


MONTHLY_MEAN_SQL = monthly_mean_sql()
DROP_NULL_MONTHS_SQL = f"SELECT * FROM ({MONTHLY_MEAN_SQL}) AS m WHERE month IS NOT NULL"
LAGGED_VALUES_SQL = lagged_values_sql()
ROLLING_MEAN_SQL = f"""
SELECT indicator_id, month, current_value,
       avg(current_value) OVER (PARTITION BY indicator_id ORDER BY month
                                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3month_avg
FROM ({MONTHLY_MEAN_SQL}) AS monthly
"""
PERCENT_CHANGES_SQL = f"""
SELECT indicator_id, month,
       (current_value - prev_month_value) / prev_month_value * 100 AS mom_change_pct,
       (current_value - prev_3month_value) / prev_3month_value * 100 AS qoq_change_pct,
       (current_value - prev_12month_value) / prev_12month_value * 100 AS yoy_change_pct
FROM ({LAGGED_VALUES_SQL}) AS lagged
"""
RETAIN_SIGNAL_MONTHS_SQL = f"""
SELECT * FROM ({MONTHLY_MEAN_SQL}) AS monthly
WHERE month >= {DEFAULT_AS_OF_SQL} - INTERVAL 36 MONTH
"""
MONTHLY_SIGNALS_SQL = signals_sql()
SIGNALS_ORDERED_SQL = f"""
SELECT * FROM ({MONTHLY_SIGNALS_SQL}) AS signals
ORDER BY indicator_id ASC NULLS LAST, month ASC
"""

# Spark SQL of the silver model over a bronze view, for a view that the catalog keeps.
MONTHLY_SIGNALS_VIEW = """
WITH monthly AS (
  SELECT indicator_id, trunc(observation_date, 'month') AS month,
         cast(sum(cast(value AS decimal(38, 15))) AS double) / count(value) AS current_value
  FROM {bronze} GROUP BY ALL
), lagged AS (
  SELECT *, lag(current_value, 1) OVER w AS one, lag(current_value, 3) OVER w AS three,
         lag(current_value, 12) OVER w AS twelve,
         avg(current_value) OVER (PARTITION BY indicator_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
           AS rolling_3month_avg
  FROM monthly WINDOW w AS (PARTITION BY indicator_id ORDER BY month)
)
SELECT indicator_id, month, current_value, (current_value - one) / one * 100 AS mom_change_pct,
       (current_value - three) / three * 100 AS qoq_change_pct,
       (current_value - twelve) / twelve * 100 AS yoy_change_pct, rolling_3month_avg
FROM lagged WHERE month >= add_months(DATE '{as_of}', -36)
"""


def _series_window():
    return Window.partitionBy("indicator_id").orderBy("month")


def monthly_mean(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (series, calendar month) with the mean of all its clean values.

    Repeated and revised rows all count; months without rows are absent.
    A NULL id is a series of its own.
    """
    return clean.groupBy(
        "indicator_id",
        F.trunc("observation_date", "month").alias("month"),
    ).agg(exact_mean(F.col("value"), rules.mean_decimals).alias("current_value"))


def monthly_profile(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``monthly_mean`` plus, per group, its row count and non-NULL value count.

    The counts let data checks on the rows being averaged (NULL ids, dates or
    values) be answered from this small table instead of another scan.
    """
    return clean.groupBy(
        "indicator_id",
        F.trunc("observation_date", "month").alias("month"),
    ).agg(
        exact_mean(F.col("value"), rules.mean_decimals).alias("current_value"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
    )


def drop_null_months(df: DataFrame) -> DataFrame:
    """Rows of a monthly result whose month is set."""
    return df.where(F.col("month").isNotNull())


def lagged_values(monthly: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the monthly mean some rows earlier in the same series.

    Offsets count rows, not calendar months, so after a skipped month the
    twelve-row value is thirteen or more months old.
    """
    w = _series_window()
    return monthly.select(
        "indicator_id",
        "month",
        "current_value",
        *[F.lag("current_value", n).over(w).alias(name) for name, n in rules.lags],
    )


def rolling_mean(monthly: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the trailing mean over this row and up to two earlier rows."""
    return monthly.select(
        "indicator_id",
        "month",
        "current_value",
        _rolling(rules).alias("rolling_3month_avg"),
    )


def _rolling(rules: Rules):
    frame = _series_window().rowsBetween(-(rules.rolling_rows - 1), Window.currentRow)
    return F.avg("current_value").over(frame)


def percent_changes(lagged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Percentage change of the mean against each lag; NULL without a base."""
    return lagged.select(
        "indicator_id",
        "month",
        *[
            percent_change(F.col("current_value"), F.col(base), rules.zero_base).alias(name)
            for name, base in rules.changes
        ],
    )


def retain_signal_months(
    df: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Months on or after ``as_of`` minus the retention, compared as days.

    Apply after the windows: older months must still feed the lags.
    """
    cutoff = F.add_months(F.lit(as_of), -rules.signal_months)
    return df.where(F.col("month") >= cutoff)


def signals_from_monthly(
    monthly: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The silver model over already resampled monthly means."""
    w = _series_window()
    with_windows = monthly.select(
        "indicator_id",
        "month",
        "current_value",
        *[F.lag("current_value", n).over(w).alias(name) for name, n in rules.lags],
        _rolling(rules).alias("rolling_3month_avg"),
    )
    with_changes = with_windows.select(
        "indicator_id",
        "month",
        "current_value",
        *[
            percent_change(F.col("current_value"), F.col(base), rules.zero_base).alias(name)
            for name, base in rules.changes
        ],
        "rolling_3month_avg",
    )
    return retain_signal_months(with_changes, as_of, rules)


def monthly_signals(
    clean: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Silver model: per series and month, the mean, its changes and rolling mean.

    Windows run over each series' full history; only then are the last
    ``signal_months`` kept.
    """
    return signals_from_monthly(monthly_mean(clean, rules), as_of, rules)


def signals_ordered(signals: DataFrame) -> DataFrame:
    """Signals by series id (byte order, NULL last), then month, ascending."""
    return signals.orderBy(F.asc_nulls_last("indicator_id"), F.asc("month"))
