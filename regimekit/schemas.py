"""Declared schemas of every input and stored table.

Inputs are always read with these schemas, never inferred, so a file that
stores a column under another type fails the read instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INDICATOR_CONFIG = _schema(
    ("indicator_id", StringType()),
    ("indicator_name", StringType()),
    ("category", StringType()),
    ("fred_series_id", StringType()),
    ("interpretation", StringType()),
    ("is_active", BooleanType()),
    ("notes", StringType()),
)

TICKER_CONFIG = _schema(
    ("ticker", StringType()),
    ("asset_name", StringType()),
    ("asset_class", StringType()),
    ("is_active", BooleanType()),
)

OBSERVATIONS = _schema(
    ("indicator_id", StringType()),
    ("observation_date", DateType()),
    ("value", DoubleType()),
    ("loaded_at", TimestampType()),
    ("source", StringType()),
)

PRICES = _schema(
    ("ticker", StringType()),
    ("price_date", DateType()),
    ("close_price", DoubleType()),
    ("loaded_at", TimestampType()),
    ("source", StringType()),
)

# The silver means that later steps derive changes from.
MONTHLY_MEANS = _schema(
    ("indicator_id", StringType()),
    ("month", DateType()),
    ("current_value", DoubleType()),
)

# The provider feed as it lands: every field is text until parsed.
LANDED = _schema(
    ("series_id", StringType()),
    ("observation_date", StringType()),
    ("value", StringType()),
    ("landed_at", TimestampType()),
)

# Raw sources by the name the pipeline knows them under.
RAW_SOURCES: dict[str, StructType] = {
    "seed_indicators": INDICATOR_CONFIG,
    "seed_tickers": TICKER_CONFIG,
    "fred_indicators": OBSERVATIONS,
    "market_prices": PRICES,
    "landed_observations": LANDED,
}
