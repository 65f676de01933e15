"""Prices beside the readings that were known on their day, for models that must not look ahead.

What is known only grows: the newest reading known on a day is the greatest one
loaded before it. So observations are reduced to the best one per day of load
before anything is joined, and one running maximum over the calendar answers for
all prices of a day at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions.dates import utc_date
from regimekit.operators.clean import CLEAN_INDICATORS_SQL, CLEAN_PRICES_SQL
from regimekit.rules import DEFAULT_RULES, Rules

# DuckDB SQL stating the expected result (raw tables as views under their names).


def _newest_sql(name: str, series: str) -> str:
    return f"""
max_by(c.value, (c.observation_date, c.loaded_at, c.value)) FILTER (c.indicator_id = '{series}') AS {name}"""


PRICES_WITH_KNOWN_INDICATORS_SQL = f"""
WITH prices AS ({CLEAN_PRICES_SQL}), known AS (
  SELECT d.price_date, {", ".join(_newest_sql(*reading) for reading in DEFAULT_RULES.known_readings)}
  FROM (SELECT DISTINCT price_date FROM prices) AS d
  LEFT JOIN ({CLEAN_INDICATORS_SQL}) AS c ON c.loaded_at < d.price_date::TIMESTAMPTZ
  GROUP BY d.price_date
)
SELECT ticker, price_date, close_price, {", ".join(name for name, _ in DEFAULT_RULES.known_readings)}
FROM prices JOIN known USING (price_date)
"""


def known_readings(clean: DataFrame, days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``price_date`` and the newest value of each configured reading loaded before that day, 00:00 UTC.

    The newest is that of the latest observation date; of several, the one loaded
    last, then the largest. Rows without a load time are never known.
    """
    reading = F.struct("observation_date", "loaded_at", "value")
    names = [name for name, _ in rules.known_readings]
    best = [F.max(F.when(F.col("indicator_id") == series, reading)).alias(name) for name, series in rules.known_readings]
    loaded = (
        clean.where(F.col("loaded_at").isNotNull() & F.col("indicator_id").isin([series for _, series in rules.known_readings]))
        .groupBy(F.date_add(utc_date(F.col("loaded_at")), 1).alias("price_date")).agg(*best)
    )
    calendar = loaded.unionByName(days.select("price_date").distinct(), allowMissingColumns=True)
    # One row per calendar day, so one task is enough for the running maximum.
    so_far = Window.partitionBy(F.lit(0)).orderBy("price_date")
    return (
        calendar.groupBy("price_date").agg(*[F.max(name).alias(name) for name in names])
        .select("price_date", *[F.max(name).over(so_far)["value"].alias(name) for name in names])
    )


def prices_with_known_indicators(prices: DataFrame, clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every clean price with the newest readings already loaded before its day.

    There is one row per price row, repeats included; a reading of which nothing
    was known yet is NULL. Later loads never change a row.
    """
    return prices.join(known_readings(clean, prices, rules), "price_date").select(
        "ticker", "price_date", "close_price", *[name for name, _ in rules.known_readings]
    )
