"""Streaming jobs end equal to their batch jobs, also across a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from regimekit.operators.clean import clean_indicators
from regimekit.operators.decisions import regime_decisions
from regimekit.operators.gold import regime_inputs
from regimekit.operators.scoring import scored_signals
from regimekit.operators.signals import monthly_mean, monthly_signals
from regimekit.sinks.store import TableStore
from regimekit.streaming import jobs as streaming
from tests.builders import config, month, observations
from tests.compare import diff_rows

AS_OF = dt.date(2024, 6, 15)
RUN_TS = dt.datetime(2024, 6, 15, 6, tzinfo=dt.timezone.utc)
SERIES = ("UNRATE", "CPIAUCSL", "BAMLH0A0HYM2", "T10Y2Y", "OTHER")


def _rows(offset):
    return [
        (s, month(y, m), 1.0 + i + m / 10 + offset)
        for i, s in enumerate(SERIES)
        for y in (2022, 2023, 2024)
        for m in range(1, 13)
        if (y, m) <= (2024, 6)
    ]


def _arrive(spark, folder, rows):
    observations(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_monthly_mean_survives_a_restart(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    arrivals, checkpoint = f"{scratch}/in", f"{scratch}/checkpoint"
    store = TableStore(spark, f"{scratch}/warehouse")
    early, late = _rows(0.0), _rows(0.5) + [(None, month(2024, 1), 7.0), ("UNRATE", month(2019, 1), 3.0)]
    _arrive(spark, arrivals, early)
    streaming.stream_monthly_mean(spark, arrivals, store, checkpoint)
    _arrive(spark, arrivals, late)
    _arrive(spark, arrivals, early[:5])
    got = streaming.stream_monthly_mean(spark, arrivals, store, checkpoint)
    expected = monthly_mean(clean_indicators(observations(spark, early + late + early[:5])))
    assert diff_rows(got.collect(), expected.collect()) == []


def test_decisions_stream_equals_batch(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    arrivals = f"{scratch}/in"
    store = TableStore(spark, f"{scratch}/warehouse")
    first, second = _rows(0.0), _rows(0.25)
    _arrive(spark, arrivals, first)
    _arrive(spark, arrivals, second)
    got = streaming.stream_regime_decisions(
        spark, arrivals, config(spark), store, f"{scratch}/checkpoint", AS_OF, RUN_TS
    )
    signals = monthly_signals(clean_indicators(observations(spark, first + second)), AS_OF)
    gold = regime_inputs(scored_signals(signals, config(spark)), RUN_TS)
    expected = regime_decisions(gold, AS_OF, RUN_TS)
    assert diff_rows(got.collect(), expected.collect()) == []


def test_new_checkpoints_and_run_parameters_take_effect(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    store = TableStore(spark, f"{scratch}/warehouse")

    def run(arrivals, checkpoint, as_of):
        return streaming.stream_regime_decisions(
            spark, f"{scratch}/{arrivals}", config(spark), store, f"{scratch}/{checkpoint}", as_of, RUN_TS, files_per_batch=None
        ).collect()

    _arrive(spark, f"{scratch}/a", _rows(0.0))
    _arrive(spark, f"{scratch}/b", _rows(0.0)[:18])
    first = run("a", "one", AS_OF)
    later = run("a", "one", dt.date(2026, 12, 15))
    assert 0 < len(later) < len(first)
    run("b", "two", AS_OF)  # another feed on the same store
    expected = monthly_mean(clean_indicators(observations(spark, _rows(0.0)[:18])))
    assert diff_rows(store.read(*streaming.MONTHLY).collect(), expected.collect()) == []


def test_bronze_stream_keeps_repeats_once(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    arrivals = f"{scratch}/in"
    rows = _rows(0.0)[:20]
    _arrive(spark, arrivals, rows)
    _arrive(spark, arrivals, rows[:3])
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    streaming.stream_clean_indicators(spark, arrivals, out, checkpoint)
    got = streaming.stream_clean_indicators(spark, arrivals, out, checkpoint)
    assert got.count() == 23


def test_long_stream_keeps_two_snapshots(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    arrivals = f"{scratch}/in"
    store = TableStore(spark, f"{scratch}/warehouse")
    rows = _rows(0.0)
    for i in range(4):
        _arrive(spark, arrivals, rows[i::4])
    got = streaming.stream_monthly_mean(spark, arrivals, store, f"{scratch}/checkpoint")
    assert len(store.versions(*streaming.MONTHLY)) == 2
    expected = monthly_mean(clean_indicators(observations(spark, rows)))
    assert diff_rows(got.collect(), expected.collect()) == []


def test_loader_stream_drops_a_series_that_turns_malformed_late(spark):
    from regimekit.plans.loader import ingest_landed_series
    from tests.builders import config_row, landed

    scratch = tempfile.mkdtemp(prefix="stream-")
    arrivals = f"{scratch}/in"
    early = [("A", f"2024-0{m}-01", f"{m}.5") for m in range(1, 7)]
    early += [("B", f"2024-0{m}-01", f"{m}.25") for m in range(1, 7)]
    late = [("B", "2024-06-15", "n/a"), ("A", "2024-06-15", " 7 ")]
    landed(spark, early).coalesce(1).write.mode("append").parquet(arrivals)
    landed(spark, late).coalesce(1).write.mode("append").parquet(arrivals)
    cfg = config(spark, [config_row("A"), config_row("B")])
    old = observations(spark, [("OLD", month(2020, 1), 1.0)])

    result = streaming.stream_ingest_landed(
        spark, arrivals, cfg, old, TableStore(spark, f"{scratch}/warehouse"),
        f"{scratch}/checkpoint", AS_OF, RUN_TS,
    )
    expected = ingest_landed_series(
        TableStore(spark, f"{scratch}/batch"), landed(spark, early + late), cfg, old, AS_OF, RUN_TS
    )
    assert {r.indicator_id for r in result.raw.collect()} == {"A"}
    assert result.raw.count() == 7
    assert diff_rows(result.raw.collect(), expected.raw.collect()) == []


def test_streams_over_an_empty_folder(spark):
    from regimekit.schemas import LANDED, OBSERVATIONS

    scratch = tempfile.mkdtemp(prefix="stream-")
    arrivals = f"{scratch}/in"
    spark.createDataFrame([], OBSERVATIONS).write.parquet(arrivals)
    store = TableStore(spark, f"{scratch}/warehouse")
    assert streaming.stream_monthly_mean(spark, arrivals, store, f"{scratch}/c1").count() == 0
    decided = streaming.stream_regime_decisions(
        spark, arrivals, config(spark), TableStore(spark, f"{scratch}/decisions"),
        f"{scratch}/c2", AS_OF, RUN_TS,
    )
    assert decided.count() == 0 and "rationale" in decided.columns
    feed = f"{scratch}/feed"
    spark.createDataFrame([], LANDED).write.parquet(feed)
    old = observations(spark, [("OLD", month(2020, 1), 1.0)])
    result = streaming.stream_ingest_landed(
        spark, feed, config(spark), old, store, f"{scratch}/c3", AS_OF, RUN_TS
    )
    assert not result.replaced and result.raw.count() == 1


def test_replayed_batch_reuses_its_stored_merge(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    arrivals = f"{scratch}/in"
    rows = _rows(0.0)
    _arrive(spark, arrivals, rows[::2])
    _arrive(spark, arrivals, rows[1::2])
    store = TableStore(spark, f"{scratch}/warehouse")
    # As if batch 0 had merged and stored its snapshot before the query stopped.
    first = monthly_mean(clean_indicators(observations(spark, rows[::2])))
    store.publish(first, *streaming.MONTHLY, run_key="b000000000000", register=False)
    got = streaming.stream_monthly_mean(spark, arrivals, store, f"{scratch}/checkpoint")
    expected = monthly_mean(clean_indicators(observations(spark, rows)))
    assert diff_rows(got.collect(), expected.collect()) == []


def test_loader_stream_keeps_the_report_current(spark):
    from regimekit.plans.loader import AUDIT_LAYER, REPORT_TABLE
    from tests.builders import config_row, landed

    scratch = tempfile.mkdtemp(prefix="stream-")
    arrivals = f"{scratch}/in"
    landed(spark, [("A", "2024-01-01", "1"), ("B", "2024-01-01", "2")]).coalesce(1) \
        .write.mode("append").parquet(arrivals)
    landed(spark, [("B", "2024-02-01", "oops"), ("A", "2024-02-01", "3")]).coalesce(1) \
        .write.mode("append").parquet(arrivals)
    store = TableStore(spark, f"{scratch}/warehouse")
    cfg = config(spark, [config_row("A"), config_row("B"), config_row("C")])
    old = observations(spark, [("OLD", month(2020, 1), 1.0)])
    streaming.stream_ingest_landed(spark, arrivals, cfg, old, store, f"{scratch}/c", AS_OF, RUN_TS)
    reports = [store.spark.read.parquet(store.version_path(AUDIT_LAYER, REPORT_TABLE, t))
               for t in store.versions(AUDIT_LAYER, REPORT_TABLE)]
    first = {r.indicator_id: r.status for r in reports[0].collect()}
    last = {r.indicator_id: (r.status, r.n_fetched) for r in reports[-1].collect()}
    assert first == {"A": "ok", "B": "ok", "C": "missing"}
    assert last == {"A": ("ok", 2), "B": ("malformed", 0), "C": ("missing", 0)}
