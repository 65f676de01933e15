"""Properties that hold for any input."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regimekit.functions.classify import risk_score
from regimekit.operators.clean import clean_indicators
from regimekit.operators.signals import monthly_mean
from tests.builders import observations

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
edges = st.sampled_from([-10.0, 0.0, 10.0, -0.0])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(finite, edges, st.none()), min_size=1, max_size=60))
def test_scores_mirror_and_stay_in_range(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "y double")
    rows = df.select(
        risk_score(F.col("y"), F.lit("LOWER_IS_RISKIER")).alias("lower"),
        risk_score(-F.col("y"), F.lit("HIGHER_IS_RISKIER")).alias("mirrored"),
        risk_score(F.col("y"), F.lit("HIGHER_IS_RISKIER")).alias("higher"),
    ).collect()
    for row in rows:
        assert row.lower == row.mirrored
        assert -2 <= row.higher <= 1 and -2 <= row.lower <= 1


def _row_key(row):
    return (row.indicator_id is None, row.indicator_id or "", row.month)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["A", "B", " a ", None]),
            st.dates(dt.date(2023, 1, 1), dt.date(2023, 4, 30)),
            st.floats(min_value=-1e4, max_value=1e4, allow_nan=False).map(lambda v: round(v, 4)),
        ),
        min_size=1,
        max_size=80,
    ),
    st.integers(min_value=1, max_value=7),
)
def test_monthly_mean_ignores_order_and_partitioning(spark, rows, parts):
    raw = observations(spark, rows)
    one = monthly_mean(clean_indicators(raw.coalesce(1))).collect()
    shuffled = monthly_mean(clean_indicators(raw.repartition(parts).orderBy(F.rand(7)))).collect()
    assert sorted(one, key=_row_key) == sorted(shuffled, key=_row_key)


def test_one_decision_per_month(spark):
    import os

    from regimekit import jobs

    df = jobs._decisions(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert df.count() == df.select("month").distinct().count()


def test_gold_is_identical_across_layouts(spark):
    import os

    from regimekit import jobs
    from regimekit.operators.clean import clean_indicators as clean
    from regimekit.operators.gold import regime_inputs
    from regimekit.operators.scoring import scored_signals
    from regimekit.operators.signals import monthly_signals
    from regimekit.session import DEFAULT_AS_OF, DEFAULT_RUN_TS

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = jobs.scan_raw_observations(spark, root)
    config = jobs._config(spark, root)

    def gold(partitions, layout):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        signals = monthly_signals(clean(layout(raw)), DEFAULT_AS_OF)
        return sorted(regime_inputs(scored_signals(signals, config), DEFAULT_RUN_TS).collect())

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        first = gold(3, lambda df: df)
        second = gold(11, lambda df: df.repartition(7).orderBy(F.rand(3)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert first == second


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fixed_point_mean_equals_the_decimal_mean(spark, scale):
    import os

    from regimekit import jobs
    from regimekit.functions.numeric import decimal_mean, exact_mean

    clean = clean_indicators(jobs.scan_raw_observations(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)))
    keys = ["indicator_id", F.trunc("observation_date", "month").alias("month")]
    rows = clean.groupBy(*keys).agg(
        exact_mean(F.col("value")).alias("fixed"), decimal_mean(F.col("value")).alias("decimal")
    ).collect()
    assert rows
    for r in rows:
        assert r.fixed == pytest.approx(r.decimal, rel=1e-15, abs=1e-15)
