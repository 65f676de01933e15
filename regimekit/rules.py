"""Every constant of the regime model in one frozen, overridable place.

The defaults are the published rule set of the monthly regime model; a team
that tunes a threshold, adds a pivoted category or renames a headline series
passes its own ``Rules`` instead of editing operators.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Every constant of the regime model; the defaults are the published rules."""

    # Lag columns of the silver model: output name and how many rows back.
    lags: tuple[tuple[str, int], ...] = (
        ("prev_month_value", 1),
        ("prev_3month_value", 3),
        ("prev_12month_value", 12),
    )
    # Percentage-change columns: output name and the lag column it compares to.
    changes: tuple[tuple[str, str], ...] = (
        ("mom_change_pct", "prev_month_value"),
        ("qoq_change_pct", "prev_3month_value"),
        ("yoy_change_pct", "prev_12month_value"),
    )
    rolling_rows: int = 3
    # "error" fails the job on a zero base, "null" yields NULL instead.
    zero_base: str = "error"
    # Decimals of the fixed-point grid behind each exact monthly mean.
    mean_decimals: int = 6
    signal_months: int = 36
    decision_months: int = 60

    # Polarity labels and the band width of the risk score.
    higher_is_riskier: str = "HIGHER_IS_RISKIER"
    lower_is_riskier: str = "LOWER_IS_RISKIER"
    band: float = 10.0
    # Score of a row without a yearly change; None leaves it out of the means.
    missing_score: int | None = 1

    # Category score columns: output name and the category value it averages.
    categories: tuple[tuple[str, str], ...] = (
        ("growth_score", "GROWTH"),
        ("inflation_score", "INFLATION"),
        ("rates_score", "RATES"),
        ("credit_score", "CREDIT"),
    )
    # Headline readings: output name, series id and the signal column read.
    headlines: tuple[tuple[str, str, str], ...] = (
        ("unemployment_rate", "UNRATE", "current_value"),
        ("cpi_yoy_change", "CPIAUCSL", "yoy_change_pct"),
        ("credit_spread", "BAMLH0A0HYM2", "current_value"),
    )
    round_scale: int = 2
    # Readings set beside market prices: output name and series id.
    known_readings: tuple[tuple[str, str], ...] = (
        ("unemployment_rate", "UNRATE"),
        ("price_level", "CPIAUCSL"),
        ("credit_spread", "BAMLH0A0HYM2"),
        ("yield_curve", "T10Y2Y"),
    )

    # Regime and confidence thresholds on the rounded composite score.
    risk_on_at: float = 0.5
    risk_off_at: float = -1.0
    high_at: float = 1.5
    medium_at: float = 0.75

    # Loader settings.
    lookback_days: int = 1825
    source_tag: str = "FRED_API"
    max_indicator_id_length: int = 50
    max_ticker_length: int = 20

    # Accepted values of the decision table's labels.
    regimes: tuple[str, ...] = ("RISK_ON", "NEUTRAL", "RISK_OFF")
    confidences: tuple[str, ...] = ("HIGH", "MEDIUM", "LOW")


DEFAULT_RULES = Rules()
