"""Physical plan shape: built-in expressions only, few shuffles, pushed filters."""

from __future__ import annotations

import pytest

from regimekit import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_gold_plan(spark, static_plans):
    plan = _plan(jobs._gold(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("Exchange hashpartitioning") <= 3
    assert "Window [" in plan and "[indicator_id" in plan
    assert "PushedFilters: [IsNotNull(observation_date), IsNotNull(value)]" in plan
    assert "ReadSchema: struct<indicator_id:string,observation_date:date,value:double>" in plan


def test_loader_never_shuffles_landed_rows_whole(spark, static_plans):
    plan = _plan(jobs.drop_missing_values(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    # The only exchange carries per-series partial counts.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_monthly_stream_is_a_stateful_aggregate_without_watermark(spark, tmp_path):
    from regimekit.streaming.jobs import read_arrivals
    from regimekit.operators.clean import clean_indicators
    from regimekit.operators.signals import monthly_mean
    from regimekit.schemas import OBSERVATIONS
    from tests.builders import month, observations

    folder = str(tmp_path / "in")
    observations(spark, [("A", month(2024, 1), 1.0)]).write.parquet(folder)
    stream = monthly_mean(clean_indicators(read_arrivals(spark, folder, OBSERVATIONS)))
    assert stream.isStreaming
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert "EventTimeWatermark" not in plan
    assert "Aggregate [indicator_id" in plan


def test_refresh_checks_do_not_read_raw_again(spark, tmp_path):
    import shutil

    from regimekit.operators.quality import declared_checks, null_counts_from_profile, quality_report
    from regimekit.plans import models
    from regimekit.session import DEFAULT_AS_OF, DEFAULT_RUN_TS
    from regimekit.sinks.store import TableStore
    from regimekit.schemas import OBSERVATIONS
    from regimekit.sources.raw import scan_path

    root = data_dir("sf0.01")
    copy = str(tmp_path / "raw_copy")
    jobs._observations(spark, root).write.parquet(copy)
    raw = scan_path(spark, copy, OBSERVATIONS)
    store = TableStore(spark, str(tmp_path / "warehouse"))
    layers = models.rebuild_models(
        store, raw, jobs._config(spark, root), jobs._prices(spark, root),
        DEFAULT_AS_OF, DEFAULT_RUN_TS, cache_monthly=True,
    )
    try:
        # Gold is stored by now; the raw copy is no longer needed by the checks.
        shutil.rmtree(copy)
        counts = {"bronze": null_counts_from_profile(layers["bronze_profile"])}
        report = quality_report(layers, declared_checks(), counts).collect()
        assert len(report) == 12
    finally:
        models.release_layers(layers)
