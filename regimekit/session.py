"""Session-level settings: run parameters, warehouse location, recommended conf.

Run parameters come from the session so scheduled jobs can be driven by
configuration alone:

``spark.regimekit.asOf``      run date (ISO date), default ``REGIMEKIT_AS_OF``, else today in UTC
``spark.regimekit.runTs``     run timestamp (ISO, UTC), default ``REGIMEKIT_RUN_TS``, else the clock
``spark.regimekit.warehouse`` folder of stored tables; by default a ``regimekit``
                        folder under the cluster's shared ``spark.checkpoint.dir``
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from regimekit.timeutil import parse_run_timestamp, run_date, run_timestamp

# The run that the SQL statements of expected results are written for.
DEFAULT_AS_OF = dt.date(2026, 12, 15)
DEFAULT_RUN_TS = dt.datetime(2026, 12, 15, 6, 0, 0, tzinfo=dt.timezone.utc)

# Settings this library relies on for large inputs: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# shuffle partitions; UTC keeps timestamps identical across clusters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# For the streaming jobs: keep aggregation state in RocksDB (off-heap, spills
# to local disk) and checkpoint only its changes each micro-batch, so state of
# many (series, month) keys neither fills executor heaps nor is rewritten
# whole every batch.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, app_name: str = "regimekit", streaming: bool = False, **conf
) -> SparkSession:
    """A session with the recommended settings, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(STREAMING_CONF if streaming else {}), **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def run_parameters(spark: SparkSession) -> tuple[dt.date, dt.datetime]:
    """The run date and run timestamp: as configured, else those of the clock."""
    as_of = spark.conf.get("spark.regimekit.asOf", None) or os.environ.get("REGIMEKIT_AS_OF")
    run_ts = spark.conf.get("spark.regimekit.runTs", None) or os.environ.get("REGIMEKIT_RUN_TS")
    stamp = parse_run_timestamp(run_ts) if run_ts else run_timestamp()
    return run_date(as_of or stamp), stamp


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a private folder of its own.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="regimekit-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession, inputs: str | None = None) -> str:
    """Folder of stored tables; one sub-folder per input root keeps inputs apart."""
    base = spark.conf.get("spark.regimekit.warehouse", None)
    if not base:
        base = f"{checkpoint_root(spark)}/regimekit"
    if inputs is None:
        return base.rstrip("/")
    digest = hashlib.sha1(inputs.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{digest}"


def sql_date(value: dt.date) -> str:
    """A DuckDB / ANSI date literal."""
    return f"DATE '{value.isoformat()}'"


def sql_timestamp(value: dt.datetime) -> str:
    """A DuckDB literal for a UTC instant."""
    return f"TIMESTAMPTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


DEFAULT_AS_OF_SQL = sql_date(DEFAULT_AS_OF)
DEFAULT_RUN_TS_SQL = sql_timestamp(DEFAULT_RUN_TS)
