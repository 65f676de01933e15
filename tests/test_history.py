"""Looking back on decisions, with stated values on small invented observations."""

from __future__ import annotations

import datetime as dt

import pytest

from regimekit.operators.clean import clean_indicators
from regimekit.operators.history import decision_lineage, point_in_time_decisions, regime_backtest
from regimekit.schemas import OBSERVATIONS
from tests.builders import config, config_row, month

UTC = dt.timezone.utc
AS_OF = dt.date(2024, 3, 15)


def _year(spark, late_base=None, extra=()):
    """UNRATE at 100 from January 2023, loaded on each month's 5th, and 105 in January 2024."""
    rows = [("UNRATE", month(2023, m), 100.0, dt.datetime(2023, m, 5, tzinfo=UTC), "A") for m in range(1, 13)]
    rows.append(("UNRATE", month(2024, 1), 105.0, dt.datetime(2024, 1, 31, 23, 59, tzinfo=UTC), "B"))
    if late_base is not None:
        rows.append(("UNRATE", month(2023, 1), late_base, dt.datetime(2024, 2, 1, tzinfo=UTC), None))
    return clean_indicators(spark.createDataFrame([*rows, *extra], OBSERVATIONS))


def _january(spark, *args, **more):
    found = point_in_time_decisions(_year(spark, *args, **more), config(spark, [config_row("UNRATE")]), AS_OF)
    return {r.month: r for r in found.collect()}


def test_a_later_load_changes_only_hindsight(spark):
    before = _january(spark)[month(2024, 1)]
    after = _january(spark, 140.0)[month(2024, 1)]  # the base becomes 120 on the run date itself
    assert (before.avg_risk_score, before.hindsight_score) == (-1.0, -1.0)
    assert (after.avg_risk_score, after.hindsight_score) == (-1.0, 1.0)
    assert (after.run_date, after.regime, after.hindsight_regime) == (month(2024, 2), "RISK_OFF", "RISK_ON")


def test_months_unknown_in_time_or_after_the_run_date_have_no_row(spark):
    extra = [
        ("UNRATE", month(2024, 2), 90.0, None, "A"),
        ("UNRATE", month(2024, 3), 90.0, dt.datetime(2024, 3, 2, tzinfo=UTC), "A"),
    ]
    assert max(_january(spark, extra=extra)) == month(2024, 1)


def test_a_zero_yearly_base_fails(spark):
    with pytest.raises(Exception, match="zero base"):
        _january(spark, extra=[("UNRATE", month(2023, 1), -100.0, dt.datetime(2023, 1, 9, tzinfo=UTC), "A")])


def test_lineage_adds_up_and_names_sources(spark):
    rows = decision_lineage(
        _year(spark, 140.0), config(spark, [config_row("UNRATE"), config_row("UNRATE", "CREDIT")]), AS_OF
    ).collect()
    january = [r for r in rows if r.month == month(2024, 1)]
    assert sorted((r.category, r.risk_score, r.contribution) for r in january) == [
        ("CREDIT", 1, 0.5), ("GROWTH", 1, 0.5)
    ]
    assert {r.base_month for r in january} == {month(2023, 1)}
    first = next(r for r in rows if r.month == month(2023, 1))
    assert (first.base_month, first.observation_count, first.sources) == (None, 2, ["A"])


def test_backtest_takes_the_month_after_and_each_class_once(spark):
    decided = spark.createDataFrame(
        [(month(2024, 1), month(2024, 2), "RISK_ON"), (month(2024, 2), month(2024, 3), "RISK_ON")],
        "month date, run_date date, regime string",
    )
    returns = spark.createDataFrame(
        [("SPY", month(2024, 1), 9.0), ("SPY", month(2024, 2), 1.0), ("SPY", month(2024, 3), 3.0),
         ("TLT", month(2024, 2), -2.0), ("TLT", month(2024, 3), None)],
        "ticker string, month date, return_pct double",
    )
    tickers = spark.createDataFrame(
        [("SPY", "EQUITY", True), ("SPY", "EQUITY", True), ("TLT", None, True), ("TLT", "BOND", False)],
        "ticker string, asset_class string, is_active boolean",
    )
    got = {r.asset_class: tuple(r)[2:] for r in regime_backtest(decided, returns, tickers).collect()}
    assert got == {
        "EQUITY": (2, 2, 2.0, pytest.approx(2**0.5), 1.0),
        None: (1, 1, -2.0, None, -2.0),
    }
