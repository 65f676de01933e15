"""Streaming variants of the bronze, monthly, decision and loader jobs.

Sources are folders that files arrive in (processed oldest first); every
query keeps its progress in a checkpoint folder, so a restarted query picks
up where it stopped without losing or repeating rows:

* Bronze streams are stateless filters written with the file sink, whose
  commit log makes each micro-batch's files visible exactly once.
* The monthly mean is a streaming aggregation keyed by (series, month) with
  no watermark: a row loaded years late still updates its month. State holds
  one exact sum and count per key, so it grows with series x months, not
  with rows. Each micro-batch merges the keys it changed into a new version
  of a snapshot table; the version is tagged with the stream's own id and the
  batch id, so a replayed batch finds its version and does not merge twice, and
  a stream with a new checkpoint starts from nothing. Superseded
  snapshots the running query wrote itself are pruned, keeping two.
* Decisions are recomputed from that snapshot after each micro-batch (lags,
  scores and the gold aggregate run over monthly rows only) and published as
  a new table version, so readers never see a partial table.
* The loader stream stages each micro-batch of the text feed as a version
  keyed by its batch id and adds its per-series counts to a counts
  snapshot, publishing the ingest report as it stands. A series can turn
  malformed in any late file, so the raw-table swap waits until the feed has
  arrived; the judgement then comes from the counts, not from a rescan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regimekit.operators.clean import clean_indicators, clean_prices
from regimekit.operators.decisions import regime_decisions
from regimekit.operators.gold import regime_inputs
from regimekit.operators.scoring import scored_signals
from regimekit.operators.signals import monthly_mean, signals_from_monthly
from regimekit.operators.ingest import (
    add_series_counts,
    drop_missing_values,
    judge_series,
    parse_landed_rows,
    series_counts,
    tag_rows,
)
from regimekit.plans.loader import AUDIT_LAYER, REPORT_TABLE, LoadResult, full_refresh_load
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.schemas import LANDED, OBSERVATIONS, PRICES
from regimekit.sinks.store import TableStore

MONTHLY = ("silver", "monthly_mean_snapshot")
DECISIONS = ("decisions", "decision_monthly_regime")
STAGED = ("staging", "landed_batches")
SERIES_COUNTS = ("staging", "landed_series_counts")
BATCH_BYTES = 64 << 30


def read_arrivals(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = 1
) -> DataFrame:
    """A stream over the Parquet files arriving in ``folder``, oldest first.

    With ``files_per_batch`` None a micro-batch takes files up to ``BATCH_BYTES``,
    which suits feeds of many files.
    """
    most = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*most).parquet(folder)


def _run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream_filter(
    spark: SparkSession,
    arrivals: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    files_per_batch: int | None,
) -> DataFrame:
    stream = transform(read_arrivals(spark, arrivals, schema, files_per_batch))
    _run_to_end(stream.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.schema(stream.schema).parquet(output)


def stream_clean_indicators(
    spark: SparkSession, arrivals: str, output: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep bronze observations current as raw observation files arrive."""
    return _stream_filter(
        spark, arrivals, OBSERVATIONS, clean_indicators, output, checkpoint, files_per_batch
    )


def stream_clean_prices(
    spark: SparkSession, arrivals: str, output: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep bronze prices current as raw price files arrive."""
    return _stream_filter(
        spark, arrivals, PRICES, clean_prices, output, checkpoint, files_per_batch
    )


def _current_or_empty(store: TableStore, table: tuple[str, str], schema: StructType) -> DataFrame:
    """The table's current version, or no rows when nothing has arrived yet."""
    current = store.read(*table)
    return current if current is not None else store.spark.createDataFrame([], schema)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the running query in its checkpoint; it outlives restarts."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"].replace("-", "")


def _batch_key(batch_id: int, stream: str = "") -> str:
    return f"{stream}b{batch_id:012d}"


def _of_stream(key: str, stream: str) -> bool:
    return key[: -len(_batch_key(0))] == stream


def _previous_snapshot(store: TableStore, batch_id: int, stream: str) -> DataFrame | None:
    earlier = [
        token for token in store.versions(*MONTHLY)
        if _of_stream(token.rsplit("-", 1)[-1], stream) and token.rsplit("-", 1)[-1] < _batch_key(batch_id, stream)
    ]
    if not earlier:
        return None
    return store.spark.read.parquet(store.version_path(*MONTHLY, earlier[-1]))


def _process_whole_batch(updates: DataFrame) -> None:
    """Keep adaptive execution from skipping an empty micro-batch's state stages.

    The state store of a streaming aggregation commits only when every one of
    its partitions runs, but adaptive execution replaces a plan over an empty
    batch with an empty relation and never runs them. Excluding that one rule
    keeps the rest of adaptive execution. The batch runs on the stream's own
    copy of the session, so the setting does not leak to other queries.
    """
    updates.sparkSession.conf.set(
        "spark.sql.adaptive.optimizer.excludedRules",
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
    )


def merge_monthly(store: TableStore, updates: DataFrame, batch_id: int, stream: str = "") -> DataFrame:
    """Fold one micro-batch's changed (series, month) means into the snapshot of its stream."""
    _process_whole_batch(updates)
    key = _batch_key(batch_id, stream)
    done = store.run_version_path(*MONTHLY, key)
    if done is not None:
        # A replayed batch: its merge is already stored, but the state stages
        # must still run so the state store commits this batch again.
        updates.write.format("noop").mode("overwrite").save()
        return store.spark.read.parquet(done)
    previous = _previous_snapshot(store, batch_id, stream)
    # The batch is read twice below (anti-join and union); keep it so its
    # stateful plan runs once.
    updates = updates.persist()
    try:
        if previous is None:
            merged = updates
        else:
            same_key = previous["indicator_id"].eqNullSafe(updates["indicator_id"]) & (
                previous["month"] == updates["month"]
            )
            merged = previous.join(updates, same_key, "left_anti").unionByName(updates)
        snapshot = store.publish(merged, *MONTHLY, run_key=key, register=False)
    finally:
        updates.unpersist()
    store.prune_own_versions(*MONTHLY)
    return snapshot


def _monthly_stream(spark: SparkSession, arrivals: str, files_per_batch: int, rules: Rules):
    raw = read_arrivals(spark, arrivals, OBSERVATIONS, files_per_batch)
    return monthly_mean(clean_indicators(raw), rules)


def stream_monthly_mean(
    spark: SparkSession,
    arrivals: str,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int | None = 1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain every series' monthly mean as observation files arrive."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        merge_monthly(store, updates, batch_id, _stream_id(spark, checkpoint))

    stream = _monthly_stream(spark, arrivals, files_per_batch, rules)
    _run_to_end(stream.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return _current_or_empty(store, MONTHLY, stream.schema)


def stream_regime_decisions(
    spark: SparkSession,
    arrivals: str,
    config: DataFrame,
    store: TableStore,
    checkpoint: str,
    as_of: dt.date,
    run_ts: dt.datetime,
    files_per_batch: int | None = 1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Keep the decision table current as observation files arrive.

    Late rows revise their month and, through the snapshot, every lag and
    score that depends on it. A restart without new files decides anew too, since
    the run parameters and the config may have changed.
    """
    decided = False

    def decisions(monthly: DataFrame) -> DataFrame:
        signals = signals_from_monthly(monthly, as_of, rules)
        gold = regime_inputs(scored_signals(signals, config, rules), run_ts, rules)
        return regime_decisions(gold, as_of, run_ts, rules)

    def decide(updates: DataFrame, batch_id: int) -> None:
        nonlocal decided
        stream_id = _stream_id(spark, checkpoint)
        monthly = merge_monthly(store, updates, batch_id, stream_id)
        store.publish(decisions(monthly), *DECISIONS, run_key=_batch_key(batch_id, stream_id))
        store.prune_own_versions(*DECISIONS)
        decided = True

    stream = _monthly_stream(spark, arrivals, files_per_batch, rules)
    _run_to_end(stream.writeStream.outputMode("update").foreachBatch(decide), checkpoint)
    monthly = store.read(*MONTHLY)
    if not decided and monthly is not None:
        return store.publish(decisions(monthly), *DECISIONS)
    return _current_or_empty(store, DECISIONS, decisions(spark.createDataFrame([], stream.schema)).schema)


def _batch_versions(store: TableStore, table: tuple[str, str], stream: str = "") -> dict[str, str]:
    """Batch key to the path of that batch's newest complete version, for the batches of a stream."""
    keys = {token: token.rsplit("-", 1)[-1] for token in store.versions(*table)}
    return {key: store.version_path(*table, token) for token, key in keys.items() if _of_stream(key, stream)}


def stage_landed_batch(
    store: TableStore,
    batch: DataFrame,
    batch_id: int,
    config: DataFrame,
    as_of: dt.date,
    rules: Rules = DEFAULT_RULES,
    stream: str = "",
) -> None:
    """Stage one micro-batch of the feed and publish the report as it stands.

    The batch's rows are stored as a version keyed by the batch id, and its
    per-series counts are added to the counts snapshot; both steps are
    skipped when a replayed batch finds them stored. The ingest report is
    judged on the counts of everything landed so far.
    """
    key = _batch_key(batch_id, stream)
    if store.run_version_path(*STAGED, key) is None:
        store.publish(batch, *STAGED, run_key=key, register=False)
    if store.run_version_path(*SERIES_COUNTS, key) is not None:
        return
    counts = series_counts(parse_landed_rows(batch), as_of, rules)
    stored = _batch_versions(store, SERIES_COUNTS, stream)
    earlier = sorted(k for k in stored if k < key)
    if earlier:
        counts = add_series_counts(store.spark.read.parquet(stored[earlier[-1]]), counts)
    merged = store.publish(counts, *SERIES_COUNTS, run_key=key, register=False)
    store.prune_own_versions(*SERIES_COUNTS)
    store.publish(
        judge_series(merged, config), AUDIT_LAYER, REPORT_TABLE, run_key=key, register=False
    )


def stream_ingest_landed(
    spark: SparkSession,
    arrivals: str,
    config: DataFrame,
    fallback_raw: DataFrame,
    store: TableStore,
    checkpoint: str,
    as_of: dt.date,
    run_ts: dt.datetime,
    files_per_batch: int | None = 1,
    rules: Rules = DEFAULT_RULES,
) -> LoadResult:
    """Land the text feed as files arrive, keeping the ingest report current.

    Each micro-batch is staged and its counts folded into the report, so the
    status of every series is visible while the feed lands. Once the feed
    has arrived, the raw table is replaced as the batch loader would:
    judged on every landed row, so a series that turns malformed in a late
    file is left out entirely, and kept when no series is ok.
    """

    def stage(batch: DataFrame, batch_id: int) -> None:
        stage_landed_batch(store, batch, batch_id, config, as_of, rules, _stream_id(spark, checkpoint))

    landed = read_arrivals(spark, arrivals, LANDED, files_per_batch)
    _run_to_end(landed.writeStream.foreachBatch(stage), checkpoint)

    stream = _stream_id(spark, checkpoint)
    staged = list(_batch_versions(store, STAGED, stream).values())
    if staged:
        feed = spark.read.schema(LANDED).parquet(*staged)
    else:
        feed = spark.createDataFrame([], LANDED)
    counted = _batch_versions(store, SERIES_COUNTS, stream)
    counts_path = counted[max(counted)] if counted else None
    counts = (
        spark.read.parquet(counts_path)
        if counts_path
        else series_counts(parse_landed_rows(feed), as_of, rules)
    )
    report = store.publish(judge_series(counts, config), AUDIT_LAYER, REPORT_TABLE)
    batch = drop_missing_values(tag_rows(parse_landed_rows(feed), report, as_of, run_ts, rules))
    result = full_refresh_load(store, batch, report, fallback_raw)
    return LoadResult(result.replaced, result.raw, report.drop("fred_series_id"))
