"""Loader job: landed feed to a fully replaced raw observation table.

Steps: judge every active series on all its landed rows and store that as
the ingest report; if at least one series is ``ok``, store the batch (the
tagged lookback rows of ok series with usable values) as the new version of
the raw table, even when it is empty. With no ok series the raw table keeps
its current version. Both writes go through the versioned store, so readers
never see a partial table and a failed write leaves the old one current.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions.text import normalise_id
from regimekit.operators.ingest import (
    drop_missing_values,
    parse_landed_rows,
    series_judgement,
    tag_rows,
)
from regimekit.operators.ingest import batch_sql, judgement_sql
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.session import DEFAULT_AS_OF_SQL, DEFAULT_RUN_TS_SQL
from regimekit.schemas import OBSERVATIONS
from regimekit.sinks.store import TableStore

RAW_LAYER = "raw"
RAW_TABLE = "fred_indicators"
AUDIT_LAYER = "audit"
REPORT_TABLE = "ingest_report"


# DuckDB SQL stating the expected results (raw tables as views under their names).


def loaded_raw_sql(as_of: str = DEFAULT_AS_OF_SQL, run_ts: str = DEFAULT_RUN_TS_SQL) -> str:
    """The raw table after a load: the batch if any series is ok, else unchanged."""
    return f"""
SELECT * FROM ({batch_sql(as_of, run_ts)}) AS batch
WHERE EXISTS (SELECT 1 FROM ({judgement_sql(as_of)}) AS j WHERE j.status = 'ok')
UNION ALL
SELECT indicator_id, observation_date, value, loaded_at, source FROM fred_indicators
WHERE NOT EXISTS (SELECT 1 FROM ({judgement_sql(as_of)}) AS j WHERE j.status = 'ok')
"""


INGEST_LANDED_SERIES_SQL = loaded_raw_sql()
FULL_REFRESH_LOAD_SQL = f"""
SELECT EXISTS (SELECT 1 FROM ({judgement_sql(DEFAULT_AS_OF_SQL)}) AS j WHERE j.status = 'ok')
         AS replaced,
       (SELECT count(*) FROM ({INGEST_LANDED_SERIES_SQL}) AS r)::BIGINT AS rows_after
"""


# The batch, and the rows of the raw table that it does not replace.
INCREMENTAL_LOAD_SQL = f"""
WITH batch AS ({batch_sql(DEFAULT_AS_OF_SQL, DEFAULT_RUN_TS_SQL)})
SELECT * FROM batch
UNION ALL
SELECT indicator_id, observation_date, value, loaded_at, source FROM fred_indicators AS f
WHERE NOT EXISTS (
  SELECT 1 FROM batch AS b
  WHERE b.observation_date = f.observation_date
    AND upper(trim(b.indicator_id, ' ')) IS NOT DISTINCT FROM upper(trim(f.indicator_id, ' '))
)
"""


@dataclass
class LoadResult:
    """Outcome of a load: whether the raw table was replaced, it, and the report."""
    replaced: bool
    raw: DataFrame
    report: DataFrame


def current_raw(store: TableStore, fallback: DataFrame) -> DataFrame:
    """The raw observation table: the newest stored version, else ``fallback``."""
    stored = store.read(RAW_LAYER, RAW_TABLE)
    if stored is None:
        return fallback
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in OBSERVATIONS.fields])


def merged(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """``batch`` and the rows of ``raw`` for which it has no row of that series and date.

    Series compare by normalised id, NULL ids as one series. Rows of ``raw``
    without a date always stay. All rows keep their ids as they came.
    """
    landed = batch.select(
        normalise_id(F.col("indicator_id")).alias("series"), F.col("observation_date").alias("day")
    ).distinct()
    same = normalise_id(F.col("indicator_id")).eqNullSafe(F.col("series"))
    kept = raw.join(landed, same & (F.col("observation_date") == F.col("day")), "left_anti")
    return batch.unionByName(kept.select(*batch.columns))


def full_refresh_load(
    store: TableStore,
    batch: DataFrame,
    report: DataFrame,
    fallback_raw: DataFrame,
    run_key: str | None = None,
) -> LoadResult:
    """Replace the raw table with ``batch`` unless ``report`` has no ok series.

    ``report`` should be stored already (it is small and read twice).
    """
    any_ok = report.where(F.col("status") == "ok").limit(1).count() > 0
    if any_ok:
        raw = store.publish(batch, RAW_LAYER, RAW_TABLE, run_key)
        return LoadResult(True, raw, report)
    return LoadResult(False, current_raw(store, fallback_raw), report)


def ingest_landed_series(
    store: TableStore,
    landed: DataFrame,
    config: DataFrame,
    fallback_raw: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    rules: Rules = DEFAULT_RULES,
    run_key: str | None = None,
    merge: bool = False,
) -> LoadResult:
    """Fetch every active series from the landed feed and replace the raw table.

    With ``merge``, rows that the batch does not replace stay in the raw table.

    With ``run_key``, a load that this run already completed is not repeated.
    A report without its raw table is judged anew, since rows may have landed
    since it was stored.
    """
    spark = fallback_raw.sparkSession
    if run_key is not None:
        report_path = store.run_version_path(AUDIT_LAYER, REPORT_TABLE, run_key)
        raw_path = store.run_version_path(RAW_LAYER, RAW_TABLE, run_key)
        if report_path is not None and raw_path is not None:
            store.register(AUDIT_LAYER, REPORT_TABLE, report_path)
            store.register(RAW_LAYER, RAW_TABLE, raw_path)
            report = spark.read.parquet(report_path)
            return LoadResult(True, spark.read.parquet(raw_path), report.drop("fred_series_id"))
    judged = series_judgement(landed, config, as_of, rules)
    report = store.publish(
        judged.select("indicator_id", "status", "n_fetched", "n_kept", "fred_series_id"),
        AUDIT_LAYER,
        REPORT_TABLE,
        run_key,
    )
    batch = drop_missing_values(
        tag_rows(parse_landed_rows(landed), report, as_of, run_ts, rules)
    )
    if merge:
        batch = merged(current_raw(store, fallback_raw), batch)
    result = full_refresh_load(store, batch, report, fallback_raw, run_key)
    return LoadResult(result.replaced, result.raw, report.drop("fred_series_id"))
