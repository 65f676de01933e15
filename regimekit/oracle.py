"""DuckDB SQL stating each job's expected result, for checking the Spark jobs.

Each statement runs over the raw tables registered as DuckDB views under
their names and uses the default run parameters. Jobs whose result SQL
cannot state exactly (approximate counts, failing loads) have no entry.
"""

from __future__ import annotations

from regimekit.operators import (
    clean,
    decisions,
    gold,
    history,
    ingest,
    known,
    leading,
    monitoring,
    outlook,
    prices,
    quality,
    scoring,
    seasonal,
    signals,
)
from regimekit.plans import loader, refresh
from regimekit.sources import raw
from regimekit.streaming import silence


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL of its expected result."""
    return {
        "scan_raw": raw.SCAN_RAW_OBSERVATIONS_SQL,
        "active_series": ingest.ACTIVE_SERIES_SQL,
        "parse_landed_rows": ingest.PARSE_LANDED_ROWS_SQL,
        "ingest_isolate_failures": ingest.INGEST_ISOLATE_FAILURES_SQL,
        "failed_series_rows": ingest.FAILED_SERIES_ROWS_SQL,
        "ingest_lookback": ingest.INGEST_LOOKBACK_SQL,
        "tag_observations": ingest.TAG_OBSERVATIONS_SQL,
        "drop_missing_values": ingest.DROP_MISSING_VALUES_SQL,
        "union_series": ingest.DROP_MISSING_VALUES_SQL,
        "ingest_report": ingest.INGEST_REPORT_SQL,
        "ingest_landed_series": loader.INGEST_LANDED_SERIES_SQL,
        "full_refresh_load": loader.FULL_REFRESH_LOAD_SQL,
        "clean_indicators": clean.CLEAN_INDICATORS_SQL,
        "quarantined_observations": clean.QUARANTINED_OBSERVATIONS_SQL,
        "clean_prices": clean.CLEAN_PRICES_SQL,
        "quarantined_prices": clean.QUARANTINED_PRICES_SQL,
        "publish_view": clean.CLEAN_INDICATORS_SQL,
        "monthly_mean": signals.MONTHLY_MEAN_SQL,
        "drop_null_months": signals.DROP_NULL_MONTHS_SQL,
        "lagged_values": signals.LAGGED_VALUES_SQL,
        "rolling_mean": signals.ROLLING_MEAN_SQL,
        "percent_changes": signals.PERCENT_CHANGES_SQL,
        "retain_signal_months": signals.RETAIN_SIGNAL_MONTHS_SQL,
        "monthly_signals": signals.MONTHLY_SIGNALS_SQL,
        "signals_ordered": signals.SIGNALS_ORDERED_SQL,
        "enrich_with_config": scoring.ENRICH_WITH_CONFIG_SQL,
        "risk_score": scoring.RISK_SCORE_SQL,
        "scored_signals": scoring.SCORED_SIGNALS_SQL,
        "unscored_series": scoring.UNSCORED_SERIES_SQL,
        "indicator_coverage": gold.INDICATOR_COVERAGE_SQL,
        "composite_score": gold.COMPOSITE_SCORE_SQL,
        "category_scores": gold.CATEGORY_SCORES_SQL,
        "headline_values": gold.HEADLINE_VALUES_SQL,
        "rounded_metrics": gold.ROUNDED_METRICS_SQL,
        "regime_inputs": gold.REGIME_INPUTS_SQL,
        "retain_decision_months": decisions.RETAIN_DECISION_MONTHS_SQL,
        "classify_regime": decisions.CLASSIFY_REGIME_SQL,
        "classify_confidence": decisions.CLASSIFY_CONFIDENCE_SQL,
        "decision_rationale": decisions.DECISION_RATIONALE_SQL,
        "audit_stamps": decisions.AUDIT_STAMPS_SQL,
        "decision_columns": decisions.DECISION_COLUMNS_SQL,
        "regime_decisions": decisions.REGIME_DECISIONS_SQL,
        "newest_first": decisions.NEWEST_FIRST_SQL,
        "latest_decisions": decisions.LATEST_DECISIONS_SQL,
        "publish_table": decisions.REGIME_DECISIONS_SQL,
        "check_not_null": quality.CHECK_NOT_NULL_SQL,
        "check_unique": quality.CHECK_UNIQUE_SQL,
        "check_accepted_values": quality.CHECK_ACCEPTED_VALUES_SQL,
        "quality_report": quality.QUALITY_REPORT_SQL,
        "rebuild_models": decisions.REGIME_DECISIONS_SQL,
        "monthly_refresh": refresh.MONTHLY_REFRESH_SQL,
        "resume_refresh_after_stop": refresh.MONTHLY_REFRESH_SQL,
        "stream_clean_indicators": clean.CLEAN_INDICATORS_SQL,
        "stream_clean_prices": clean.CLEAN_PRICES_SQL,
        "stream_monthly_mean": signals.MONTHLY_MEAN_SQL,
        "stream_regime_decisions": decisions.REGIME_DECISIONS_SQL,
        "stream_ingest_landed": loader.INGEST_LANDED_SERIES_SQL,
        "stream_silent_series": silence.SILENT_SERIES_SQL,
        "series_freshness": monitoring.SERIES_FRESHNESS_SQL,
        "regime_transitions": monitoring.REGIME_TRANSITIONS_SQL,
        "observation_revisions": monitoring.OBSERVATION_REVISIONS_SQL,
        "leading_series": leading.LEADING_SERIES_SQL,
        "price_returns": prices.PRICE_RETURNS_SQL,
        "prices_with_known_indicators": known.PRICES_WITH_KNOWN_INDICATORS_SQL,
        "seasonally_adjusted": seasonal.SEASONALLY_ADJUSTED_SQL,
        "similar_periods": outlook.SIMILAR_PERIODS_SQL,
        "late_month_estimate": outlook.LATE_MONTH_ESTIMATE_SQL,
        "point_in_time_decisions": history.POINT_IN_TIME_DECISIONS_SQL,
        "regime_backtest": history.REGIME_BACKTEST_SQL,
        "decision_lineage": history.DECISION_LINEAGE_SQL,
        "incremental_load": loader.INCREMENTAL_LOAD_SQL,
        "refresh_in_steps": refresh.REFRESH_IN_STEPS_SQL,
    }


ORDERED_RESULTS = frozenset({"signals_ordered", "newest_first", "latest_decisions", "refresh_in_steps"})
