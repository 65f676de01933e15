"""Monthly price returns of active tickers, for a market check beside the macro regime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.operators.clean import CLEAN_PRICES_SQL

# DuckDB SQL stating the expected result (raw tables as views under their names).
PRICE_RETURNS_SQL = f"""
WITH daily AS (
  SELECT ticker, price_date, avg(close_price) AS close_price
  FROM ({CLEAN_PRICES_SQL}) AS clean
  WHERE ticker IN (SELECT ticker FROM seed_tickers WHERE is_active)
  GROUP BY ticker, price_date
), monthly AS (
  SELECT ticker, date_trunc('month', price_date)::DATE AS month,
         arg_max(close_price, price_date) AS month_close
  FROM daily GROUP BY ALL
)
SELECT m.ticker, m.month, m.month_close,
       (m.month_close - p.month_close) / p.month_close * 100 AS return_pct
FROM monthly AS m
LEFT JOIN monthly AS p
  ON p.ticker = m.ticker AND p.month = (m.month - INTERVAL 1 MONTH)::DATE
"""


def price_returns(clean: DataFrame, tickers: DataFrame) -> DataFrame:
    """``ticker, month, month_close, return_pct`` per active ticker and month with a price.

    The close is the mean of all rows of the month's last priced day. The
    return is NULL if the calendar month before has no price. Config tickers
    match exactly. Rows are combined per day before the shuffle, and each later
    step sees at most one row per ticker and day.
    """
    active = tickers.where("is_active").select("ticker").distinct()
    daily = (
        clean.join(active, "ticker", "left_semi")
        .groupBy("ticker", "price_date").agg(F.avg("close_price").alias("close_price"))
    )
    monthly = daily.groupBy("ticker", F.trunc("price_date", "month").alias("month")).agg(
        F.max_by("close_price", "price_date").alias("month_close")
    )
    before = monthly.select(
        "ticker", F.add_months("month", 1).alias("month"), F.col("month_close").alias("previous")
    )
    change = (F.col("month_close") - F.col("previous")) / F.col("previous") * 100
    return monthly.join(before, ["ticker", "month"], "left").select(
        "ticker", "month", "month_close", change.alias("return_pct")
    )
