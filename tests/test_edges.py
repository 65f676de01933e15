"""Edge semantics of cleaning, resampling, scoring and deciding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regimekit.functions.numeric import percent_change
from regimekit.functions.classify import risk_score
from regimekit.operators.clean import (
    clean_indicators,
    clean_prices,
    quarantined_observations,
    quarantined_prices,
)
from regimekit.operators.decisions import decision_rationale, regime_decisions, retain_decision_months
from regimekit.operators.gold import regime_inputs
from regimekit.operators.quality import check_accepted_values, check_not_null, check_unique
from regimekit.operators.scoring import scored_signals, unscored_series
from regimekit.operators.signals import lagged_values, monthly_mean, monthly_signals
from regimekit.rules import Rules
from tests.builders import config, config_row, month, observations, prices
from tests.compare import diff_rows

NAN = float("nan")
RUN_TS = dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)


def test_cleaning_keeps_zero_negative_and_null_ids(spark):
    d = dt.date(2024, 1, 2)
    raw = observations(
        spark,
        [(" unrate ", d, 1.0), ("A", None, 1.0), ("B", d, None), ("C", d, 0.0),
         ("D", d, -1.0), (None, d, 2.0), ("E", d, NAN), ("\tF", d, 3.0)],
    )
    kept = {(r.indicator_id, r.value) for r in clean_indicators(raw).collect()}
    assert kept == {("UNRATE", 1.0), ("C", 0.0), ("D", -1.0), (None, 2.0), ("\tF", 3.0)}
    reasons = sorted(r.reason for r in quarantined_observations(raw).collect())
    assert reasons == ["nan_value", "null_date", "null_value"]


def test_cleaning_twice_changes_nothing(spark):
    d = dt.date(2024, 1, 2)
    raw = observations(spark, [(" ab ", d, 1.0), ("cd", d, 2.0), (None, d, 3.0)])
    once = clean_indicators(raw)
    assert diff_rows(clean_indicators(once).collect(), once.collect()) == []


def test_price_cleaning(spark):
    d = dt.date(2024, 1, 2)
    raw = prices(
        spark,
        [(" spy ", d, 10.0), ("A", d, 0.0), ("B", d, -1.0), ("C", d, None), ("D", d, NAN),
         ("E", None, 5.0)],
    )
    assert [(r.ticker, r.close_price) for r in clean_prices(raw).collect()] == [("SPY", 10.0)]
    reasons = sorted(r.reason for r in quarantined_prices(raw).collect())
    assert reasons == ["nan_price", "non_positive", "non_positive", "null_date", "null_price"]


def test_mean_counts_every_row(spark):
    d = dt.date(2024, 1, 5)
    raw = observations(spark, [("X", d, 1.0), ("X", d, 1.0), ("X", d + dt.timedelta(days=3), 4.0)])
    rows = monthly_mean(clean_indicators(raw)).collect()
    assert [(r.month, r.current_value) for r in rows] == [(month(2024, 1), 2.0)]


def test_lags_count_rows_not_months(spark):
    months = [month(2023, m) for m in range(1, 13) if m != 6] + [month(2024, 1), month(2024, 2)]
    raw = observations(spark, [("X", m, float(i + 1)) for i, m in enumerate(months)])
    rows = {r.month: r for r in lagged_values(monthly_mean(clean_indicators(raw))).collect()}
    assert rows[month(2024, 1)].prev_12month_value is None
    assert rows[month(2024, 2)].prev_12month_value == 1.0


def test_zero_base_fails_or_gives_null(spark):
    df = spark.createDataFrame([(1.0, 0.0)], "cur double, prev double")
    with pytest.raises(Exception, match="zero base"):
        df.select(percent_change(F.col("cur"), F.col("prev"))).collect()
    got = df.select(percent_change(F.col("cur"), F.col("prev"), "null").alias("p")).collect()
    assert got[0].p is None


def test_divisor_keeps_its_sign(spark):
    df = spark.createDataFrame([(0.25, -0.5)], "cur double, prev double")
    change = df.select(percent_change(F.col("cur"), F.col("prev")).alias("p")).collect()[0].p
    assert change == pytest.approx(-150.0)
    score = (
        df.select(risk_score(F.lit(change), F.lit("LOWER_IS_RISKIER")).alias("s")).collect()[0].s
    )
    assert score == -2


@pytest.mark.parametrize(
    "yoy, higher, lower",
    [(10.5, -2, 1), (10.0, -1, 1), (0.0, 0, 0), (-10.0, 1, -1), (None, 1, 1),
     (10.000000000000009, -2, 1)],
)
def test_score_bands(spark, yoy, higher, lower):
    df = spark.createDataFrame([(yoy,)], "y double")
    row = df.select(
        risk_score(F.col("y"), F.lit("HIGHER_IS_RISKIER")).alias("h"),
        risk_score(F.col("y"), F.lit("LOWER_IS_RISKIER")).alias("l"),
        risk_score(F.col("y"), F.lit("higher_is_riskier")).alias("other"),
        risk_score(F.col("y"), F.lit(None).cast("string")).alias("none"),
    ).collect()[0]
    assert (row.h, row.l, row.other, row.none) == (higher, lower, 0, 0)


def test_missing_score_can_be_left_out(spark):
    df = spark.createDataFrame([(None,)], "y double")
    rules = Rules(missing_score=None)
    got = df.select(risk_score(F.col("y"), F.lit("HIGHER_IS_RISKIER"), rules).alias("s")).collect()
    assert got[0].s is None


def _yearly_rows(series, start_value, end_value):
    """Twelve months of 2023 at ``start_value``, then 2024-01 at ``end_value``."""
    return [(series, month(2023, m), start_value) for m in range(1, 13)] + [
        (series, month(2024, 1), end_value)
    ]


def test_join_is_exact_and_duplicates_weigh(spark):
    rows = (
        _yearly_rows("UP", 100.0, 120.0)            # +20%: scores -2
        + _yearly_rows("FLAT", 100.0, 80.0)         # -20%: scores +1
        + _yearly_rows("IDLE", 100.0, 80.0)         # inactive
        + _yearly_rows("LOOSE", 100.0, 80.0)        # not configured
        + _yearly_rows("lower", 100.0, 80.0)        # configured only in lower case
    )
    cfg = config(
        spark,
        [config_row("UP"), config_row("UP"), config_row("FLAT"),
         config_row("IDLE", active=False), config_row("Lower"), config_row("NULLFLAG", active=None)],
    )
    signals = monthly_signals(clean_indicators(observations(spark, rows)), dt.date(2024, 1, 15))
    gold = regime_inputs(scored_signals(signals, cfg), RUN_TS).where(
        F.col("month") == month(2024, 1)
    )
    row = gold.collect()[0]
    assert row.indicator_count == 2
    assert row.avg_risk_score == -1.0
    reasons = {r.indicator_id: r.reason for r in unscored_series(signals, cfg).collect()}
    assert reasons == {"IDLE": "inactive", "LOOSE": "unconfigured", "LOWER": "unconfigured"}


def test_signal_retention_depends_on_the_day(spark):
    rows = [("X", month(y, m), float(y * 12 + m)) for y in range(2020, 2025) for m in range(1, 13)
            if (y, m) <= (2024, 6)]
    clean = clean_indicators(observations(spark, rows))
    first = monthly_signals(clean, dt.date(2024, 6, 1))
    second = monthly_signals(clean, dt.date(2024, 6, 2))
    assert first.count() == 37 and second.count() == 36
    oldest = first.orderBy("month").first()
    assert oldest.month == month(2021, 6) and oldest.yoy_change_pct is not None


def test_decision_retention(spark):
    gold = spark.createDataFrame(
        [(month(2019, 6), 0.0), (month(2019, 7), 0.0)], "month date, avg_risk_score double"
    )
    kept = retain_decision_months(gold, dt.date(2024, 6, 15)).collect()
    assert [r.month for r in kept] == [month(2019, 7)]


def test_rounded_mean_decides(spark):
    rows, cfg = [], []
    for i in range(200):
        series = f"S{i:03d}"
        cfg.append(config_row(series))
        end = 80.0 if i < 99 else 95.0        # -20% scores +1, -5% scores 0
        rows += _yearly_rows(series, 100.0, end)
    signals = monthly_signals(clean_indicators(observations(spark, rows)), dt.date(2024, 1, 15))
    gold = regime_inputs(scored_signals(signals, config(spark, cfg)), RUN_TS)
    decisions = regime_decisions(gold, dt.date(2024, 1, 15), RUN_TS)
    row = decisions.where(F.col("month") == month(2024, 1)).collect()[0]
    assert row.avg_risk_score == 0.5
    assert row.regime == "RISK_ON"


def test_rationale_formats(spark):
    gold = spark.createDataFrame(
        [(month(2024, 1), -1.5, None, -0.0, 0.25, 1234567.89, 4.0),
         (month(2024, 2), 0.0, 0.0, 0.0, 0.0, None, 4.0)],
        "month date, avg_risk_score double, growth_score double, inflation_score double, "
        "credit_score double, unemployment_rate double, credit_spread double",
    )
    got = {r.month: r.rationale for r in decision_rationale(gold).collect()}
    assert got[month(2024, 1)] == (
        "Regime: RISK_OFF | Avg Score: -1.50 | Growth: 0.00 | Inflation: 0.00 | "
        "Credit: 0.25 | Unemployment: 1234567.89% | Credit Spread: 4.00bps"
    )
    assert got[month(2024, 2)] is None


def test_checks(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), (None,), ("BAD",)], "v string")
    assert check_not_null(df, "v").count() == 2
    assert [(r.v, r.n) for r in check_unique(df, "v").collect()] == [("a", 2)]
    outside = check_accepted_values(df, "v", ["a"]).collect()
    assert [(r.v, r.n) for r in outside] == [("BAD", 1)]


def test_regime_transitions_compare_calendar_neighbours(spark):
    from regimekit.operators.monitoring import regime_transitions

    decisions = spark.createDataFrame(
        [(month(2024, 1), "RISK_ON", 1.0), (month(2024, 2), "RISK_ON", 0.5),
         (month(2024, 3), "RISK_OFF", -1.5), (month(2024, 5), "NEUTRAL", 0.0)],
        "month date, regime string, avg_risk_score double",
    )
    got = [(r.month, r.previous_regime, r.regime) for r in regime_transitions(decisions).collect()]
    assert got == [(month(2024, 3), "RISK_ON", "RISK_OFF")]


def test_series_freshness_reports_silent_series(spark):
    from regimekit.operators.monitoring import series_freshness

    raw = observations(spark, [(" a ", dt.date(2024, 5, 31), 1.0), ("A", dt.date(2024, 6, 3), 2.0)])
    cfg = config(spark, [config_row("A"), config_row("SILENT"), config_row("OFF", active=False)])
    got = {
        r.indicator_id: (r.last_observation_date, r.clean_rows, r.days_behind)
        for r in series_freshness(clean_indicators(raw), cfg, dt.date(2024, 6, 15)).collect()
    }
    assert got == {"A": (dt.date(2024, 6, 3), 2, 12), "SILENT": (None, 0, None)}


def test_mean_keeps_tiny_huge_and_overflowing_groups(spark):
    d = dt.date(2024, 1, 5)
    tiny = [("TINY", d, 1.25e-12), ("TINY", d, 3.5e-12)]
    huge = [("HUGE", d, 3e22), ("HUGE", d, 1e22)]
    big = [("BIG", d, 9e19)] * 4000            # beyond the fixed-point grid
    over = [("OVER", d, 8e9 + 0.25)] * 2000    # on the grid, but the long sum overflows
    mixed = [("MIX", d, 0.0), ("MIX", d, 2.5), ("MIX", d, -1e-9), ("MIX", d, 1e21)]
    rows = monthly_mean(clean_indicators(observations(spark, tiny + huge + big + over + mixed))).collect()
    got = {r.indicator_id: r.current_value for r in rows}
    assert got["TINY"] == pytest.approx(2.375e-12, rel=1e-12)
    assert got["HUGE"] == pytest.approx(2e22, rel=1e-12)
    assert got["BIG"] == pytest.approx(9e19, rel=1e-12)
    assert got["OVER"] == pytest.approx(8e9 + 0.25, rel=1e-12)
    assert got["MIX"] == pytest.approx((2.5 - 1e-9 + 1e21) / 4, rel=1e-12)


def test_zero_base_fails_without_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(1.0, 0.0)], "cur double, prev double")
        with pytest.raises(Exception, match="zero base"):
            df.select(percent_change(F.col("cur"), F.col("prev"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_null_counts_from_profile_equal_a_scan(spark):
    from regimekit.operators.quality import null_counts_from_profile
    from regimekit.operators.signals import monthly_profile

    d = dt.date(2024, 1, 2)
    raw = observations(
        spark,
        [(None, d, 1.0), (None, None, None), ("A", None, 2.0), ("A", d, None), ("B", d, 3.0),
         ("B", d, None), (None, d, None)],
    )
    derived = null_counts_from_profile(monthly_profile(raw)).collect()[0]
    scanned = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ("indicator_id", "observation_date", "value")]
    ).collect()[0]
    assert derived.asDict() == scanned.asDict()
