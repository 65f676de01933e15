"""Typing of the landed text feed.

A date is accepted only as exactly ``YYYY-MM-DD`` naming a real calendar
day. A value is trimmed of surrounding whitespace and is then either missing
(empty, NULL or any-case ``NaN``), a plain decimal number (optional sign,
digits, optional fraction, optional exponent), or unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Whitespace stripped around values: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def parse_iso_date(text: Column) -> Column:
    """The date ``text`` names, or NULL when it is not a strict ISO date.

    Once the text is known to be exactly ``dddd-dd-dd``, Spark's built-in
    string-to-date cast parses it (and rejects impossible days such as
    February 30) without a formatter object per row.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def trim_whitespace(text: Column) -> Column:
    """Strip surrounding whitespace (space, tab, newline, vertical tab, form feed, return)."""
    return F.btrim(text, F.lit(WHITESPACE))


def trimmed_is_missing(trimmed: Column) -> Column:
    """Missing: NULL, empty or any-case NaN, judged on the trimmed text."""
    return (
        trimmed.isNull()
        | (trimmed == "")
        | ((F.length(trimmed) == 3) & (F.lower(trimmed) == "nan"))
    )


def trimmed_is_number(trimmed: Column) -> Column:
    """Whether trimmed text is a plain decimal number; NULL counts as no."""
    return F.coalesce(trimmed.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal_text(text: Column) -> Column:
    """The number ``text`` holds, or NULL when it is missing or unparseable."""
    trimmed = trim_whitespace(text)
    return F.when(trimmed_is_number(trimmed), trimmed.try_cast("double"))


def status_of(date_ok: Column, missing: Column, number: Column) -> Column:
    """``bad_date``, ``bad_value``, ``missing`` or ``ok`` from the row's tests."""
    return (
        F.when(~date_ok, F.lit("bad_date"))
        .when(~missing & ~number, F.lit("bad_value"))
        .when(missing, F.lit("missing"))
        .otherwise(F.lit("ok"))
    )


def landed_status(date_text: Column, value_text: Column) -> Column:
    """The status of one landed row, as a single expression."""
    trimmed = trim_whitespace(value_text)
    return status_of(
        parse_iso_date(date_text).isNotNull(),
        trimmed_is_missing(trimmed),
        trimmed_is_number(trimmed),
    )


def type_landed(landed: DataFrame) -> DataFrame:
    """Landed rows with their text kept and typed date, value and status added.

    Built as stacked projections so the trimmed text and the pattern tests
    are computed once per row rather than once per use.
    """
    staged = landed.select(
        "series_id",
        F.col("observation_date").alias("date_text"),
        F.col("value").alias("value_text"),
        parse_iso_date(F.col("observation_date")).alias("_date"),
        trim_whitespace(F.col("value")).alias("_trimmed"),
    )
    tested = staged.select(
        "series_id", "date_text", "value_text", "_date", "_trimmed",
        trimmed_is_missing(F.col("_trimmed")).alias("_missing"),
        trimmed_is_number(F.col("_trimmed")).alias("_number"),
    )
    return tested.select(
        "series_id",
        "date_text",
        "value_text",
        F.col("_date").alias("observation_date"),
        F.when(F.col("_number"), F.col("_trimmed").try_cast("double")).alias("value"),
        status_of(F.col("_date").isNotNull(), F.col("_missing"), F.col("_number")).alias("status"),
    )
