"""Scoring and classification rules of the regime model, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regimekit.functions.numeric import plain_decimal_text
from regimekit.rules import DEFAULT_RULES, Rules


def risk_score(yoy: Column, interpretation: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Band a yearly change into -2..+1 by the series' polarity.

    Higher-is-riskier: -2 above +band, -1 in (0, band], 0 in (-band, 0],
    +1 at or below -band. Lower-is-riskier mirrors it (its score at y is the
    higher-is-riskier score at -y). A NULL change scores ``missing_score``
    under both; any other polarity, NULL included, scores 0. Polarity is
    compared exactly.
    """
    band = F.lit(rules.band)
    missing = F.lit(rules.missing_score).cast("int")
    higher = (
        F.when(yoy.isNull(), missing)
        .when(yoy > band, F.lit(-2))
        .when(yoy > 0, F.lit(-1))
        .when(yoy > -band, F.lit(0))
        .otherwise(F.lit(1))
    )
    lower = (
        F.when(yoy.isNull(), missing)
        .when(yoy < -band, F.lit(-2))
        .when(yoy < 0, F.lit(-1))
        .when(yoy < band, F.lit(0))
        .otherwise(F.lit(1))
    )
    return (
        F.when(interpretation == F.lit(rules.higher_is_riskier), higher)
        .when(interpretation == F.lit(rules.lower_is_riskier), lower)
        .otherwise(F.lit(0))
        .cast("int")
    )


def classify_regime(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """RISK_ON at or above ``risk_on_at``, RISK_OFF at or below ``risk_off_at``.

    Everything else, NULL included, is NEUTRAL.
    """
    return (
        F.when(score >= F.lit(rules.risk_on_at), F.lit("RISK_ON"))
        .when(score <= F.lit(rules.risk_off_at), F.lit("RISK_OFF"))
        .otherwise(F.lit("NEUTRAL"))
    )


def classify_confidence(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """HIGH, MEDIUM or LOW on the size of the score; NULL gives LOW."""
    size = F.abs(score)
    return (
        F.when(size >= F.lit(rules.high_at), F.lit("HIGH"))
        .when(size >= F.lit(rules.medium_at), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def decision_rationale(
    regime: Column,
    avg_score: Column,
    growth: Column,
    inflation: Column,
    credit: Column,
    unemployment: Column,
    spread: Column,
    scale: int = 2,
) -> Column:
    """The readable explanation of one month's decision.

    Growth, inflation and credit print 0.00 when absent; a missing
    unemployment or spread reading makes the whole text NULL.
    """

    def text(col: Column) -> Column:
        return plain_decimal_text(col, scale)

    def zero_if_null(col: Column) -> Column:
        return text(F.coalesce(col, F.lit(0.0)))

    return F.concat(
        F.lit("Regime: "),
        regime,
        F.lit(" | Avg Score: "),
        text(avg_score),
        F.lit(" | Growth: "),
        zero_if_null(growth),
        F.lit(" | Inflation: "),
        zero_if_null(inflation),
        F.lit(" | Credit: "),
        zero_if_null(credit),
        F.lit(" | Unemployment: "),
        text(unemployment),
        F.lit("% | Credit Spread: "),
        text(spread),
        F.lit("bps"),
    )
