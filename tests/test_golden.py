"""An eighteen-month case worked out by hand, reaching every regime/confidence pair."""

from __future__ import annotations

import datetime as dt

import pytest

from regimekit.operators.clean import clean_indicators
from regimekit.operators.decisions import regime_decisions
from regimekit.operators.gold import regime_inputs
from regimekit.operators.quality import quality_report
from regimekit.operators.scoring import scored_signals
from regimekit.operators.signals import monthly_signals
from tests.builders import config, month, observations

AS_OF = dt.date(2024, 6, 15)
RUN_TS = dt.datetime(2024, 6, 15, 6, 0, tzinfo=dt.timezone.utc)
SERIES = ("UNRATE", "CPIAUCSL", "BAMLH0A0HYM2", "T10Y2Y")
# Month -> values in SERIES order; None means no row.
MONTHS = {
    **{month(2023, m): (4.0, 200.0, 4.0, 1.0) for m in range(1, 13)},
    month(2024, 1): (5.0, 250.0, 6.0, 0.5),
    month(2024, 2): (4.25, 206.25, 4.25, 0.9375),
    month(2024, 3): (4.25, 212.5, 4.25, 1.0),
    month(2024, 4): (4.0, 200.0, 4.0, 1.0),
    month(2024, 5): (3.5, 200.0, 3.0, 1.0),
    month(2024, 6): (None, None, 3.0, 1.5),
}
EXPECTED = {
    month(2024, 1): (-2.0, "RISK_OFF", "HIGH"),
    month(2024, 2): (-1.0, "RISK_OFF", "MEDIUM"),
    month(2024, 3): (-0.75, "NEUTRAL", "MEDIUM"),
    month(2024, 4): (0.0, "NEUTRAL", "LOW"),
    month(2024, 5): (0.5, "RISK_ON", "LOW"),
    month(2024, 6): (1.0, "RISK_ON", "MEDIUM"),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (series, m, values[i])
        for m, values in MONTHS.items()
        for i, series in enumerate(SERIES)
        if values[i] is not None
    ]
    clean = clean_indicators(observations(spark, rows))
    signals = monthly_signals(clean, AS_OF)
    scored = scored_signals(signals, config(spark))
    gold = regime_inputs(scored, RUN_TS)
    decisions = regime_decisions(gold, AS_OF, RUN_TS)
    return {"bronze": clean, "silver": signals, "gold": gold, "decisions": decisions}


def test_counts(golden):
    assert golden["silver"].count() == 70
    assert golden["decisions"].count() == 18


def test_decisions_by_month(golden):
    got = {r.month: r for r in golden["decisions"].collect()}
    for m in MONTHS:
        if m.year == 2023:
            assert (got[m].avg_risk_score, got[m].regime, got[m].confidence) == (
                1.0, "RISK_ON", "MEDIUM"
            )
    for m, (score, regime, confidence) in EXPECTED.items():
        assert (got[m].avg_risk_score, got[m].regime, got[m].confidence) == (
            score, regime, confidence
        )


def test_unemployment_changes_in_february(golden):
    row = (
        golden["silver"]
        .where("indicator_id = 'UNRATE' AND month = DATE'2024-02-01'")
        .collect()[0]
    )
    assert row.mom_change_pct == pytest.approx(-15.0)
    assert row.qoq_change_pct == pytest.approx(6.25)
    assert row.yoy_change_pct == pytest.approx(6.25)
    assert row.rolling_3month_avg == pytest.approx(13.25 / 3)


def test_gold_details(golden):
    gold = {r.month: r for r in golden["gold"].collect()}
    assert gold[month(2024, 2)].cpi_yoy_change == 3.13
    june = gold[month(2024, 6)]
    assert june.indicator_count == 2
    assert june.growth_score is None and june.inflation_score is None


def test_rationale(golden):
    got = {r.month: r.rationale for r in golden["decisions"].collect()}
    assert got[month(2024, 3)] == (
        "Regime: NEUTRAL | Avg Score: -0.75 | Growth: -1.00 | Inflation: -1.00 | "
        "Credit: -1.00 | Unemployment: 4.25% | Credit Spread: 4.25bps"
    )
    assert got[month(2024, 6)] is None


def test_all_checks_pass(golden):
    report = quality_report(golden).collect()
    assert len(report) == 12
    failing = {(r.model, r.column, r.check) for r in report if not r.passed}
    assert failing == set()
