"""Edge input and restarts: values stated by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regimekit.functions.numeric import exact_mean
from regimekit.functions.parsing import type_landed
from regimekit.operators import decisions, ingest, signals
from regimekit.plans.refresh import monthly_refresh
from regimekit.schemas import OBSERVATIONS
from regimekit.session import run_parameters
from regimekit.sinks.store import TableStore
from regimekit.sources.raw import SchemaMismatch, scan_path
from tests.builders import config, landed, observations, prices

AS_OF, RUN_TS = dt.date(2024, 6, 15), dt.datetime(2024, 6, 15, 6, tzinfo=dt.timezone.utc)


def test_mean_keeps_decimals_of_large_values(spark):
    values = [1234567.1234567, -1234567.1234562]
    got = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_mean(F.col("v"))).first()[0]
    assert got == pytest.approx(sum(values) / 2, abs=1e-12)


def test_odd_line_ends_are_flagged_not_fatal(spark):
    rows = landed(spark, [("A", "2024-01-01\n", "1"), ("B", "2024-01-01", "1.5 "), ("C", "2024-01-01", "1.5\x85"), ("D", "2024-01-01", " 1.5\n")])
    got = {r.series_id: (r.status, r.value) for r in type_landed(rows).collect()}
    assert got["A"][0] == "bad_date" and got["B"] == ("bad_value", None) and got["C"] == ("bad_value", None)
    assert got["D"] == ("ok", 1.5)


@pytest.mark.parametrize("order", ["ab", "ba"])
@pytest.mark.parametrize("kind", ["float", "int"])
def test_any_file_of_another_type_fails_the_scan(spark, tmp_path, order, kind):
    good = observations(spark, [("A", dt.date(2024, 1, 1), 1.0)])
    frames = {"a": good, "b": good.withColumn("value", F.col("value").cast(kind))}
    for name in order:
        frames[name].write.mode("append").parquet(str(tmp_path / "t"))
    with pytest.raises(SchemaMismatch):
        scan_path(spark, str(tmp_path / "t"), OBSERVATIONS)


def test_lookback_filter_reaches_the_scan_and_keeps_the_rows(spark, tmp_path):
    feed = landed(spark, [("A", d, "1") for d in ("2019-06-16", "2019-06-17", "2024-06-15", "2024-06-16", "2024-06-1x", None)])
    feed.write.parquet(str(tmp_path / "feed"))
    stored = spark.read.parquet(str(tmp_path / "feed"))
    pruned = ingest.landed_in_lookback(stored, AS_OF)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(observation_date" in plan
    whole = ingest.ingest_lookback(ingest.parse_landed_rows(stored), AS_OF)
    assert sorted(ingest.ingest_lookback(ingest.parse_landed_rows(pruned), AS_OF).collect()) == sorted(whole.collect())
    assert whole.count() == 2


def test_clock_is_the_default_run(spark, monkeypatch):
    monkeypatch.delenv("REGIMEKIT_AS_OF", raising=False)
    monkeypatch.delenv("REGIMEKIT_RUN_TS", raising=False)
    fresh = spark.newSession()
    fresh.conf.unset("spark.regimekit.asOf")
    fresh.conf.unset("spark.regimekit.runTs")
    if fresh.conf.get("spark.regimekit.asOf", None) is None:
        as_of, run_ts = run_parameters(fresh)
        assert as_of == run_ts.date() and abs(dt.datetime.now(dt.timezone.utc) - run_ts).total_seconds() < 60


def _refresh(spark, store, feed, **kw):
    return monthly_refresh(store, feed, config(spark), observations(spark, []), prices(spark, []), AS_OF, RUN_TS, **kw)


def test_refresh_after_a_finished_run_reads_the_new_feed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "w"))
    feed = [("UNRATE", "2024-05-01", "4.0")]
    assert _refresh(spark, store, landed(spark, feed)).load.raw.count() == 1
    assert _refresh(spark, store, landed(spark, [*feed, ("UNRATE", "2024-04-01", "4.1")])).load.raw.count() == 2


def test_resumed_run_registers_what_was_stored(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "w"))
    feed = landed(spark, [("UNRATE", "2024-05-01", "4.0")])
    register = TableStore.register

    def stop(self, layer, name, path):  # a stop between write and registration
        if layer == "gold":
            raise KeyboardInterrupt
        register(self, layer, name, path)

    monkeypatch.setattr(TableStore, "register", stop)
    with pytest.raises(KeyboardInterrupt):
        _refresh(spark, store, feed)
    monkeypatch.setattr(TableStore, "register", register)
    gold = _refresh(spark, store, feed).layers["gold"]
    assert len(store.versions("gold", "fct_regime_inputs")) == 1
    assert spark.table("gold.fct_regime_inputs").collect() == gold.collect()


def test_stacking_keeps_repeated_rows_of_both_frames(spark):
    row = ("A", dt.date(2024, 1, 1), 1.0)
    both = ingest.union_series([observations(spark, [row, row]), observations(spark, [row, ("B", None, None)])])
    assert sorted(r.indicator_id for r in both.collect()) == ["A", "A", "A", "B"]


def test_orders_and_null_months(spark):
    days = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    decided = spark.createDataFrame(
        [(days[i], "NEUTRAL", "LOW", str(i)) for i in (2, 0, 3, 1)], "month date, regime string, confidence string, rationale string"
    )
    assert [r.month for r in decisions.newest_first(decided).collect()] == days[::-1]
    assert [r.rationale for r in decisions.latest_decisions(decided, 3).collect()] == ["3", "2", "1"]
    monthly = spark.createDataFrame([("A", None, 1.0), ("A", days[0], 2.0)], "indicator_id string, month date, current_value double")
    assert [r.current_value for r in signals.drop_null_months(monthly).collect()] == [2.0]
