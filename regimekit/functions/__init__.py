"""Column builders: every scalar rule of the model as a built-in Spark expression."""

from regimekit.functions.numeric import (
    exact_mean,
    percent_change,
    plain_decimal_text,
    round_half_up,
)
from regimekit.functions.parsing import (
    landed_status,
    parse_decimal_text,
    parse_iso_date,
)
from regimekit.functions.classify import (
    classify_confidence,
    classify_regime,
    decision_rationale,
    risk_score,
)
from regimekit.functions.text import normalise_id, strip_spaces

__all__ = [
    "classify_confidence",
    "classify_regime",
    "decision_rationale",
    "exact_mean",
    "landed_status",
    "normalise_id",
    "parse_decimal_text",
    "parse_iso_date",
    "percent_change",
    "plain_decimal_text",
    "risk_score",
    "round_half_up",
    "strip_spaces",
]
