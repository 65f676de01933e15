"""Loading, rebuilding and reading as separate steps; merged loads; price returns."""

from __future__ import annotations

import datetime as dt

import pytest

from regimekit import jobs
from regimekit.operators.prices import price_returns
from regimekit.operators.signals import signals_ordered
from regimekit.plans.loader import merged
from tests.builders import config, landed, observations
from tests.compare import diff_rows
from tests.conftest import data_dir


def day(month, of_month):
    return dt.date(2024, month, of_month)


def test_each_step_works_on_what_the_one_before_stored(spark, tmp_path):
    spark.conf.set("spark.regimekit.warehouse", str(tmp_path))
    try:
        root = data_dir("sf0.001")
        with pytest.raises(LookupError):
            jobs.stored_decisions(spark, root)
        jobs.rebuild_from_store(spark, root)
        before = jobs.stored_decisions(spark, root).collect()
        assert before == jobs.latest_decisions(spark, root).collect()
        jobs.load_feed(spark, root)
        assert jobs.stored_decisions(spark, root).collect() == before
        jobs.rebuild_from_store(spark, root)
        assert jobs.stored_decisions(spark, root).collect() == jobs.refresh_in_steps(spark, root).collect()
    finally:
        spark.conf.unset("spark.regimekit.warehouse")


def test_merge_replaces_only_landed_days(spark):
    raw = observations(spark, [(" a", day(1, 1), 1.0), ("A", day(1, 2), 2.0), (None, day(1, 1), 3.0), ("A", None, 4.0)])
    batch = observations(spark, [("A", day(1, 1), 9.0), (None, day(1, 1), 8.0)])
    once = merged(raw, batch)
    assert sorted(r.value for r in once.collect()) == [2.0, 4.0, 8.0, 9.0]
    assert sorted(r.value for r in merged(once, batch).collect()) == [2.0, 4.0, 8.0, 9.0]


def test_returns_do_not_bridge_gaps(spark):
    rows = [("X", day(1, 5), 50.0), ("X", day(1, 31), 90.0), ("X", day(1, 31), 110.0), ("X", day(2, 1), 110.0),
            ("X", day(4, 1), 55.0), ("Y", day(1, 1), 1.0), (None, day(1, 1), 1.0)]
    clean = spark.createDataFrame(rows, "ticker string, price_date date, close_price double")
    tickers = spark.createDataFrame([("X", True), ("X", True), ("Y", False), (None, True)], "ticker string, is_active boolean")
    got = {r.month.month: (r.month_close, r.return_pct) for r in price_returns(clean, tickers).collect()}
    assert got == {1: (100.0, None), 2: (110.0, pytest.approx(10.0)), 4: (55.0, None)}


def test_bronze_view_shows_rows_that_arrive_later(spark, tmp_path):
    path = str(tmp_path / "fred_indicators.parquet")
    observations(spark, [(" a ", day(1, 1), 1.0), ("B", None, 2.0)]).write.parquet(path)
    assert [r.indicator_id for r in jobs.publish_bronze_view(spark, str(tmp_path)).collect()] == ["A"]
    observations(spark, [("c", day(1, 2), 3.0)]).write.mode("append").parquet(path)
    assert sorted(r.indicator_id for r in spark.table("bronze.stg_fred_indicators").collect()) == ["A", "C"]


def test_a_rebuild_leaves_a_view_in_each_layer(spark):
    root = data_dir("odd")
    jobs.rebuild_models(spark, root)
    assert diff_rows(spark.table("silver.int_macro_signals").collect(), jobs.monthly_signals(spark, root).collect()) == []
    assert diff_rows(spark.table("bronze.stg_fred_indicators").collect(), jobs.clean_indicators(spark, root).collect()) == []
    assert spark.table("bronze.stg_market_prices").count() == jobs.clean_prices(spark, root).count()


def test_each_incremental_load_starts_from_the_given_table(spark, tmp_path):
    row = lambda series, value: observations(spark, [(series, day(1, 1), value)])
    config(spark).write.parquet(str(tmp_path / "seed_indicators.parquet"))
    landed(spark, [("UNRATE", "2026-11-01", "4.5")]).write.parquet(str(tmp_path / "landed_observations.parquet"))
    row("UNRATE", 1.0).write.parquet(str(tmp_path / "fred_indicators.parquet"))
    assert sorted(r.value for r in jobs.incremental_load(spark, str(tmp_path)).collect()) == [1.0, 4.5]
    row("NEW", 2.0).write.mode("append").parquet(str(tmp_path / "fred_indicators.parquet"))
    assert sorted(r.value for r in jobs.incremental_load(spark, str(tmp_path)).collect()) == [1.0, 2.0, 4.5]


def test_signals_come_by_series_then_month_and_null_last(spark):
    rows = [("b", day(1, 1)), (None, day(2, 1)), ("a", day(3, 1)), ("B", day(1, 1)), (None, day(1, 1)), ("a", day(1, 1)), ("", day(1, 1))]
    frame = spark.createDataFrame(rows, "indicator_id string, month date").repartition(4)
    got = [(r.indicator_id, r.month.month) for r in signals_ordered(frame).collect()]
    assert got == [("", 1), ("B", 1), ("a", 1), ("a", 3), ("b", 1), (None, 1), (None, 2)]
