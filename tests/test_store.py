"""Whole-table replacement, failed writes and restarts of the refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from regimekit.plans.refresh import monthly_refresh, run_key
from regimekit.sinks.store import TableStore, publish_view
from tests.builders import config, landed, month, observations, prices
from tests.compare import diff_rows

AS_OF = dt.date(2024, 6, 15)
RUN_TS = dt.datetime(2024, 6, 15, 6, tzinfo=dt.timezone.utc)


def test_publish_replaces_whole_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish(spark.range(3), "gold", "t")
    store.publish(spark.range(5), "gold", "t")
    assert store.read("gold", "t").count() == 5
    assert spark.table("gold.t").count() == 5


def test_failed_write_keeps_previous_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish(spark.range(3), "gold", "t")
    failing = spark.range(10).select(
        F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("write stopped")))
        .alias("id")
    )
    with pytest.raises(Exception, match="write stopped"):
        store.publish(failing, "gold", "t")
    assert store.read("gold", "t").count() == 3
    assert len(store.versions("gold", "t")) == 1


def test_unmarked_folder_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.publish(spark.range(2), "raw", "t")
    os.makedirs(os.path.join(root, "raw", "t", "v=99999999999999999999-partial"))
    assert store.read("raw", "t").count() == 2


def test_view_is_not_stored(spark):
    df = spark.range(4)
    assert publish_view(df, "bronze", "numbers").count() == 4
    assert spark.table("bronze_numbers").count() == 4


def _inputs(spark):
    series = ("UNRATE", "CPIAUCSL", "BAMLH0A0HYM2", "T10Y2Y")
    feed = [
        (s, f"{y}-{m:02d}-01", str(1.0 + i + (y - 2022) * 0.5 + m / 100))
        for i, s in enumerate(series)
        for y in (2022, 2023, 2024)
        for m in range(1, 13)
        if (y, m) <= (2024, 6)
    ]
    old = observations(spark, [("UNRATE", month(2020, 1), 1.0)])
    price_rows = prices(spark, [("SPY", dt.date(2024, 1, 2), 470.0)])
    return landed(spark, feed), config(spark), old, price_rows


def test_restart_finishes_like_one_run(spark):
    feed, cfg, old, price_rows = _inputs(spark)
    whole = TableStore(spark, tempfile.mkdtemp(prefix="whole-"))
    expected = monthly_refresh(whole, feed, cfg, old, price_rows, AS_OF, RUN_TS)

    stopped = TableStore(spark, tempfile.mkdtemp(prefix="stopped-"))
    monthly_refresh(stopped, feed, cfg, old, price_rows, AS_OF, RUN_TS, until="models")
    resumed = monthly_refresh(stopped, feed, cfg, old, price_rows, AS_OF, RUN_TS)

    assert diff_rows(resumed.decisions.collect(), expected.decisions.collect()) == []
    assert diff_rows(resumed.quality.collect(), expected.quality.collect()) == []
    key = run_key(AS_OF, RUN_TS)
    raw_versions = [t for t in stopped.versions("raw", "fred_indicators") if t.endswith(key)]
    gold_versions = [t for t in stopped.versions("gold", "fct_regime_inputs") if t.endswith(key)]
    assert len(raw_versions) == 1 and len(gold_versions) == 1


def test_mismatched_stored_type_fails(spark):
    from regimekit.schemas import OBSERVATIONS
    from regimekit.sources.raw import SchemaMismatch, scan_path

    folder = tempfile.mkdtemp(prefix="typed-")
    spark.createDataFrame([("A", "2024-01-01", "1.5")], "indicator_id string, "
                          "observation_date string, value string").write.parquet(folder + "/t")
    with pytest.raises(SchemaMismatch):
        scan_path(spark, folder + "/t", OBSERVATIONS)


def test_restart_after_gold_only(spark):
    from regimekit.operators.clean import clean_indicators
    from regimekit.operators.gold import regime_inputs
    from regimekit.operators.scoring import scored_signals
    from regimekit.operators.signals import monthly_signals
    from regimekit.plans.loader import ingest_landed_series

    feed, cfg, old, price_rows = _inputs(spark)
    whole = TableStore(spark, tempfile.mkdtemp(prefix="whole-"))
    expected = monthly_refresh(whole, feed, cfg, old, price_rows, AS_OF, RUN_TS)

    stopped = TableStore(spark, tempfile.mkdtemp(prefix="stopped-"))
    key = run_key(AS_OF, RUN_TS)
    load = ingest_landed_series(stopped, feed, cfg, old, AS_OF, RUN_TS, run_key=key)
    signals = monthly_signals(clean_indicators(load.raw), AS_OF)
    stopped.publish(regime_inputs(scored_signals(signals, cfg), RUN_TS), "gold", "fct_regime_inputs", key)

    resumed = monthly_refresh(stopped, feed, cfg, old, price_rows, AS_OF, RUN_TS)
    assert diff_rows(resumed.decisions.collect(), expected.decisions.collect()) == []
    assert len([t for t in stopped.versions("gold", "fct_regime_inputs") if t.endswith(key)]) == 1
    assert len([t for t in stopped.versions("raw", "fred_indicators") if t.endswith(key)]) == 1


def test_restart_after_report_judges_the_feed_anew(spark):
    from regimekit.operators.ingest import series_judgement
    from regimekit.plans.loader import AUDIT_LAYER, REPORT_TABLE

    feed, cfg, old, price_rows = _inputs(spark)
    whole = TableStore(spark, tempfile.mkdtemp(prefix="whole-"))
    expected = monthly_refresh(whole, feed, cfg, old, price_rows, AS_OF, RUN_TS)

    stopped = TableStore(spark, tempfile.mkdtemp(prefix="stopped-"))
    key = run_key(AS_OF, RUN_TS)
    judged = series_judgement(feed, cfg, AS_OF)
    stopped.publish(
        judged.select("indicator_id", "status", "n_fetched", "n_kept", "fred_series_id"),
        AUDIT_LAYER, REPORT_TABLE, key,
    )
    resumed = monthly_refresh(stopped, feed, cfg, old, price_rows, AS_OF, RUN_TS)
    assert diff_rows(resumed.decisions.collect(), expected.decisions.collect()) == []
    assert len(stopped.versions(AUDIT_LAYER, REPORT_TABLE)) == 2
    assert len(stopped.versions("raw", "fred_indicators")) == 1


def test_refresh_with_empty_inputs(spark):
    from regimekit.schemas import LANDED, OBSERVATIONS, PRICES

    store = TableStore(spark, tempfile.mkdtemp(prefix="empty-"))
    empty_feed = spark.createDataFrame([], LANDED)
    empty_raw = spark.createDataFrame([], OBSERVATIONS)
    empty_prices = spark.createDataFrame([], PRICES)
    result = monthly_refresh(store, empty_feed, config(spark), empty_raw, empty_prices, AS_OF, RUN_TS)
    assert not result.load.replaced
    assert result.decisions.count() == 0
    report = {(r.model, r.column, r.check): r.failures for r in result.quality.collect()}
    assert len(report) == 12 and set(report.values()) == {0}


def test_schema_sample_skips_hidden_files(spark):
    from regimekit.sources.raw import first_data_file

    folder = tempfile.mkdtemp(prefix="hidden-")
    os.makedirs(os.path.join(folder, "_spark_metadata"))
    with open(os.path.join(folder, "_spark_metadata", "0"), "w") as f:
        f.write("v1\n")
    spark.range(3).write.parquet(os.path.join(folder, "part"))
    found = first_data_file(spark, folder)
    assert found is not None and "/part/" in found and found.endswith(".parquet")
    single = first_data_file(spark, found)
    assert single == found
