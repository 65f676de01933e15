"""Loader steps over the landed provider feed.

The feed is one scan of landed text files, not one request per series. A
series is judged on all of its landed rows by a grouped aggregate (partial
counts before the shuffle, so a hot series costs one row per map task); the
judgement, one row per configured series, is then joined back to the rows.
That join is on the provider id: adaptive execution broadcasts the judged
side when it is small and splits a hot series' partition when it is not.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions.parsing import landed_status, type_landed
from regimekit.operators.scoring import active_config
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.session import DEFAULT_AS_OF_SQL, DEFAULT_RUN_TS_SQL
from regimekit.timeutil import run_timestamp

BAD_STATUSES = ("bad_date", "bad_value")

# DuckDB SQL stating the expected results (raw tables as views under their names).

_TRIMMED_SQL = r"regexp_replace(value, '^\s+|\s+$', '', 'g')"
_IS_NUMBER_SQL = (
    rf"coalesce(regexp_full_match({_TRIMMED_SQL}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'),"
    " false)"
)
_IS_MISSING_SQL = f"(value IS NULL OR {_TRIMMED_SQL} = '' OR lower({_TRIMMED_SQL}) = 'nan')"
_PARSED_DATE_SQL = (
    "CASE WHEN regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " THEN try_strptime(observation_date, '%Y-%m-%d')::DATE END"
)
_STATUS_SQL = f"""
CASE WHEN ({_PARSED_DATE_SQL}) IS NULL THEN 'bad_date'
     WHEN NOT {_IS_MISSING_SQL} AND NOT {_IS_NUMBER_SQL} THEN 'bad_value'
     WHEN {_IS_MISSING_SQL} THEN 'missing' ELSE 'ok' END
"""

PARSE_LANDED_ROWS_SQL = f"""
SELECT series_id, {_PARSED_DATE_SQL} AS observation_date,
       CASE WHEN {_IS_NUMBER_SQL} THEN {_TRIMMED_SQL}::DOUBLE END AS value,
       {_STATUS_SQL} AS status
FROM landed_observations
"""
ACTIVE_SERIES_SQL = "SELECT indicator_id, fred_series_id FROM seed_indicators WHERE is_active"


def lookback_sql(as_of: str) -> str:
    """DuckDB SQL of the parsed landed rows inside the lookback."""
    return f"""
SELECT * FROM ({PARSE_LANDED_ROWS_SQL}) AS parsed
WHERE observation_date BETWEEN {as_of} - 1825 AND {as_of}
"""


def judgement_sql(as_of: str) -> str:
    """DuckDB SQL of the per-config-row series judgement."""
    return f"""
WITH parsed AS ({PARSE_LANDED_ROWS_SQL}),
per_series AS (
  SELECT series_id, count(*) AS n_rows,
         count_if(status IN ('bad_date', 'bad_value')) AS n_bad,
         count_if(observation_date BETWEEN {as_of} - 1825 AND {as_of}) AS n_window,
         count_if(observation_date BETWEEN {as_of} - 1825 AND {as_of}
                  AND value IS NOT NULL AND NOT isnan(value)) AS n_usable
  FROM parsed GROUP BY series_id
)
SELECT a.indicator_id, a.fred_series_id,
       CASE WHEN p.n_rows IS NULL THEN 'missing' WHEN p.n_bad > 0 THEN 'malformed'
            ELSE 'ok' END AS status,
       CASE WHEN p.n_rows IS NOT NULL AND p.n_bad = 0 THEN p.n_window ELSE 0 END::BIGINT
         AS n_fetched,
       CASE WHEN p.n_rows IS NOT NULL AND p.n_bad = 0 THEN p.n_usable ELSE 0 END::BIGINT
         AS n_kept
FROM ({ACTIVE_SERIES_SQL}) AS a
LEFT JOIN per_series AS p ON a.fred_series_id = p.series_id
"""


def tagged_sql(as_of: str, run_ts: str) -> str:
    """DuckDB SQL of the tagged lookback rows of ok series."""
    return f"""
SELECT j.indicator_id, l.observation_date, l.value, {run_ts} AS loaded_at,
       'FRED_API' AS source
FROM ({lookback_sql(as_of)}) AS l
JOIN ({judgement_sql(as_of)}) AS j
  ON l.series_id = j.fred_series_id AND j.status = 'ok'
"""


def batch_sql(as_of: str, run_ts: str) -> str:
    """DuckDB SQL of one load's batch: tagged rows with usable values."""
    return f"""
SELECT * FROM ({tagged_sql(as_of, run_ts)}) AS t
WHERE value IS NOT NULL AND NOT isnan(value)
"""


INGEST_LOOKBACK_SQL = lookback_sql(DEFAULT_AS_OF_SQL)
INGEST_ISOLATE_FAILURES_SQL = f"""
SELECT indicator_id, fred_series_id, status FROM ({judgement_sql(DEFAULT_AS_OF_SQL)}) AS j
"""
INGEST_REPORT_SQL = f"""
SELECT indicator_id, status, n_fetched, n_kept FROM ({judgement_sql(DEFAULT_AS_OF_SQL)}) AS j
"""
FAILED_SERIES_ROWS_SQL = f"""
SELECT j.indicator_id, l.series_id, l.observation_date, l.value,
       CASE WHEN ({_STATUS_SQL}) IN ('bad_date', 'bad_value') THEN ({_STATUS_SQL}) ELSE 'ok' END
         AS reason
FROM landed_observations AS l
JOIN ({judgement_sql(DEFAULT_AS_OF_SQL)}) AS j
  ON l.series_id = j.fred_series_id AND j.status = 'malformed'
"""
TAG_OBSERVATIONS_SQL = tagged_sql(DEFAULT_AS_OF_SQL, DEFAULT_RUN_TS_SQL)
DROP_MISSING_VALUES_SQL = batch_sql(DEFAULT_AS_OF_SQL, DEFAULT_RUN_TS_SQL)


def active_series(config: DataFrame) -> DataFrame:
    """Indicator id and provider id of every active config row, as stored."""
    return active_config(config).select("indicator_id", "fred_series_id")


def parse_landed_rows(landed: DataFrame) -> DataFrame:
    """Type each landed row and flag it ``ok``, ``missing``, ``bad_date`` or ``bad_value``."""
    return type_landed(landed).select("series_id", "observation_date", "value", "status")


def _in_lookback(date_col, as_of: dt.date, rules: Rules):
    return date_col.between(F.date_sub(F.lit(as_of), rules.lookback_days), F.lit(as_of))


def landed_in_lookback(landed: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Landed rows whose date text sorts within the lookback.

    Valid dates are ISO text, which sorts as dates do, so this keeps every row
    that ``ingest_lookback`` keeps, and unlike a filter on the parsed date it
    reaches the Parquet scan.
    """
    first = as_of - dt.timedelta(days=rules.lookback_days)
    return landed.where(F.col("observation_date").between(first.isoformat(), as_of.isoformat()))


def ingest_lookback(parsed: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parsed rows dated within ``lookback_days`` before ``as_of``, both ends inclusive."""
    return parsed.where(_in_lookback(F.col("observation_date"), as_of, rules))


def _usable(value):
    return value.isNotNull() & ~F.isnan(value)


def series_counts(
    parsed: DataFrame, as_of: dt.date | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per landed series id: rows, unparseable rows, and rows in the lookback.

    Counts add up across disjoint parts of a feed, so a stream can keep them
    current by summing the counts of each arriving part. Without ``as_of``
    the lookback counts are 0.
    """
    counts = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status").isin(*BAD_STATUSES)).alias("n_bad"),
    ]
    if as_of is None:
        counts += [F.lit(0).cast("bigint").alias("n_window"),
                   F.lit(0).cast("bigint").alias("n_usable")]
    else:
        in_window = _in_lookback(F.col("observation_date"), as_of, rules)
        counts += [
            F.count_if(in_window).alias("n_window"),
            F.count_if(in_window & _usable(F.col("value"))).alias("n_usable"),
        ]
    return parsed.groupBy("series_id").agg(*counts)


def add_series_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """The counts of two disjoint parts of a feed, added per series."""
    return left.unionByName(right).groupBy("series_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_rows", "n_bad", "n_window", "n_usable")]
    )


def judge_series(counts: DataFrame, config: DataFrame) -> DataFrame:
    """One row per active config row: status and lookback counts of its series.

    ``missing`` when no landed row carries its provider id, ``malformed``
    when any does not parse, else ``ok``. Counts are 0 unless ``ok``.
    """
    joined = active_series(config).join(
        counts, F.col("fred_series_id") == F.col("series_id"), "left"
    )
    status = (
        F.when(F.col("n_rows").isNull(), F.lit("missing"))
        .when(F.col("n_bad") > 0, F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    ok = status == F.lit("ok")
    return joined.select(
        "indicator_id",
        "fred_series_id",
        status.alias("status"),
        F.when(ok, F.col("n_window")).otherwise(F.lit(0)).cast("bigint").alias("n_fetched"),
        F.when(ok, F.col("n_usable")).otherwise(F.lit(0)).cast("bigint").alias("n_kept"),
    )


def series_judgement(
    landed: DataFrame,
    config: DataFrame,
    as_of: dt.date | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Judge every active config row's series on all of its landed rows.

    The per-series counts are a grouped aggregate with partial counts before
    the shuffle, so a hot series costs one row per map task.
    """
    return judge_series(series_counts(parse_landed_rows(landed), as_of, rules), config)


def ingest_isolate_failures(landed: DataFrame, config: DataFrame) -> DataFrame:
    """Status of each active config row's series, judged on all its landed rows."""
    return series_judgement(landed, config, None).select(
        "indicator_id", "fred_series_id", "status"
    )


def ingest_report(
    landed: DataFrame, config: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per active config row: status, rows fetched in the lookback, rows kept."""
    return series_judgement(landed, config, as_of, rules).select(
        "indicator_id", "status", "n_fetched", "n_kept"
    )


def failed_series_rows(landed: DataFrame, config: DataFrame) -> DataFrame:
    """Quarantine: landed rows of malformed series, text unchanged, with a reason.

    The reason is ``bad_date``, ``bad_value`` or ``ok`` (missing values are ok
    here); each malformed config row repeats its series' rows.
    """
    status = landed_status(F.col("observation_date"), F.col("value"))
    malformed = ingest_isolate_failures(landed, config).where(F.col("status") == "malformed")
    # Each task holds its share of these series and reads the rows past them, unsorted.
    series = malformed.select("indicator_id", "fred_series_id").hint("shuffle_hash")
    return landed.join(series, F.col("series_id") == F.col("fred_series_id")).select(
        "indicator_id",
        "series_id",
        "observation_date",
        "value",
        F.when(status.isin(*BAD_STATUSES), status).otherwise(F.lit("ok")).alias("reason"),
    )


def tag_rows(
    parsed: DataFrame,
    judged: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Lookback rows of ``ok`` series shaped as raw observations."""
    ok = judged.where(F.col("status") == "ok").select("indicator_id", "fred_series_id")
    rows = ingest_lookback(parsed, as_of, rules)
    return rows.join(ok, F.col("series_id") == F.col("fred_series_id")).select(
        "indicator_id",
        "observation_date",
        "value",
        F.lit(run_timestamp(run_ts)).alias("loaded_at"),
        F.lit(rules.source_tag).alias("source"),
    )


def tag_observations(
    landed: DataFrame,
    config: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fetched rows of ``ok`` series as raw observations: config id, date, value,
    load time and the constant source tag. Missing values stay as NULL."""
    judged = series_judgement(landed, config, as_of, rules)
    return tag_rows(parse_landed_rows(landed), judged, as_of, run_ts, rules)


def drop_missing_values(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows whose ``col`` is neither NULL nor NaN."""
    return df.where(_usable(F.col(col)))


def union_series(frames: list[DataFrame]) -> DataFrame:
    """Multiset union of observation frames aligned by column name."""
    if not frames:
        raise ValueError("union_series needs at least one frame")
    return reduce(lambda left, right: left.unionByName(right), frames)


def ingest_batch(
    landed: DataFrame,
    config: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The rows one load writes: tagged lookback rows of ok series with values."""
    return drop_missing_values(tag_observations(landed, config, as_of, run_ts, rules))
