"""Bronze layer: cleaned observations and prices, and what cleaning drops.

Each cleaner is a single narrow filter and projection, so the NULL tests
reach the Parquet scan as pushed filters and nothing shuffles. The
quarantine outputs are the exact complement: a cleaned row and its
quarantined counterpart account for every input row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions.text import normalise_id

# DuckDB SQL stating the expected results (raw tables as views under their names).


def clean_indicators_sql(raw: str = "fred_indicators") -> str:
    """DuckDB SQL of the bronze observations over relation ``raw``."""
    return f"""
SELECT upper(trim(indicator_id, ' ')) AS indicator_id, observation_date, value,
       loaded_at, source
FROM {raw}
WHERE observation_date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""


CLEAN_INDICATORS_SQL = clean_indicators_sql()

# Spark SQL of the bronze observations, for a view that the catalog keeps.
CLEAN_INDICATORS_VIEW = """
SELECT upper(btrim(indicator_id, ' ')) AS indicator_id, observation_date, value, loaded_at, source
FROM {raw}
WHERE observation_date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""

# The same for the bronze prices.
CLEAN_PRICES_VIEW = """
SELECT upper(btrim(ticker, ' ')) AS ticker, price_date, close_price, loaded_at, source
FROM {raw}
WHERE price_date IS NOT NULL AND close_price IS NOT NULL AND NOT isnan(close_price) AND close_price > 0
"""

QUARANTINED_OBSERVATIONS_SQL = """
SELECT indicator_id, observation_date, value, loaded_at, source,
       CASE WHEN observation_date IS NULL THEN 'null_date'
            WHEN value IS NULL THEN 'null_value'
            ELSE 'nan_value' END AS reason
FROM fred_indicators
WHERE observation_date IS NULL OR value IS NULL OR isnan(value)
"""

CLEAN_PRICES_SQL = """
SELECT upper(trim(ticker, ' ')) AS ticker, price_date, close_price, loaded_at, source
FROM market_prices
WHERE price_date IS NOT NULL AND close_price IS NOT NULL AND NOT isnan(close_price)
  AND close_price > 0
"""

QUARANTINED_PRICES_SQL = """
SELECT ticker, price_date, close_price, loaded_at, source,
       CASE WHEN price_date IS NULL THEN 'null_date'
            WHEN close_price IS NULL THEN 'null_price'
            WHEN isnan(close_price) THEN 'nan_price'
            ELSE 'non_positive' END AS reason
FROM market_prices
WHERE price_date IS NULL OR close_price IS NULL OR isnan(close_price) OR close_price <= 0
"""


def _usable(value: F.Column) -> F.Column:
    return value.isNotNull() & ~F.isnan(value)


def clean_indicators(raw: DataFrame) -> DataFrame:
    """Observations with a date and a usable value, ids normalised.

    Zero and negative values, repeated and revised rows and NULL ids are
    kept; NaN values are dropped along with NULL ones.
    """
    return raw.where(F.col("observation_date").isNotNull() & _usable(F.col("value"))).select(
        normalise_id(F.col("indicator_id")).alias("indicator_id"),
        "observation_date",
        "value",
        "loaded_at",
        "source",
    )


def quarantined_observations(raw: DataFrame) -> DataFrame:
    """The raw observation rows cleaning drops, with the first failing reason."""
    reason = (
        F.when(F.col("observation_date").isNull(), F.lit("null_date"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.isnan("value"), F.lit("nan_value"))
    )
    return (
        raw.select(
            "indicator_id", "observation_date", "value", "loaded_at", "source",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    """Prices with a date and a positive number as close, tickers normalised."""
    price = F.col("close_price")
    return raw.where(
        F.col("price_date").isNotNull() & _usable(price) & (price > 0)
    ).select(
        normalise_id(F.col("ticker")).alias("ticker"),
        "price_date",
        "close_price",
        "loaded_at",
        "source",
    )


def quarantined_prices(raw: DataFrame) -> DataFrame:
    """The raw price rows price cleaning drops, with the first failing reason."""
    price = F.col("close_price")
    reason = (
        F.when(F.col("price_date").isNull(), F.lit("null_date"))
        .when(price.isNull(), F.lit("null_price"))
        .when(F.isnan(price), F.lit("nan_price"))
        .when(price <= 0, F.lit("non_positive"))
    )
    return (
        raw.select(
            "ticker", "price_date", "close_price", "loaded_at", "source",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
