"""Small hand-made inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from regimekit.schemas import INDICATOR_CONFIG, LANDED, OBSERVATIONS, PRICES

LOADED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

DEFAULT_CONFIG = [
    ("UNRATE", "Unemployment", "GROWTH", "UNRATE", "HIGHER_IS_RISKIER", True, None),
    ("CPIAUCSL", "Consumer prices", "INFLATION", "CPIAUCSL", "HIGHER_IS_RISKIER", True, None),
    ("BAMLH0A0HYM2", "High-yield spread", "CREDIT", "BAMLH0A0HYM2", "HIGHER_IS_RISKIER", True, None),
    ("T10Y2Y", "10y minus 2y", "RATES", "T10Y2Y", "LOWER_IS_RISKIER", True, None),
]


def observations(spark, rows):
    """Raw observations from (id, date, value) triples."""
    return spark.createDataFrame(
        [(i, d, v, LOADED, "FRED_API") for i, d, v in rows], OBSERVATIONS
    )


def config(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else DEFAULT_CONFIG, INDICATOR_CONFIG)


def config_row(indicator_id, category="GROWTH", polarity="HIGHER_IS_RISKIER", active=True):
    return (indicator_id, indicator_id, category, indicator_id, polarity, active, None)


def prices(spark, rows):
    return spark.createDataFrame(
        [(t, d, p, LOADED, "FEED") for t, d, p in rows], PRICES
    )


def landed(spark, rows):
    """Landed feed rows from (series_id, date_text, value_text) triples."""
    return spark.createDataFrame([(s, d, v, LOADED) for s, d, v in rows], LANDED)


def month(year: int, m: int) -> dt.date:
    return dt.date(year, m, 1)
