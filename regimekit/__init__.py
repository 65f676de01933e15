"""Monthly macro regime decisions as Spark DataFrame jobs.

Raw economic series are cleaned, resampled to calendar months, turned into
period-over-period changes and rolling means, scored against per-series
rules and classified each month as RISK_ON, NEUTRAL or RISK_OFF with a
confidence and a readable rationale; data-quality checks report on every
published layer.
"""

__version__ = "0.1.0"
