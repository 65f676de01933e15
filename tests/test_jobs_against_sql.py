"""Every job with an SQL statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from regimekit import jobs
from regimekit.oracle import ORDERED_RESULTS, oracle_queries
from tests.compare import diff_rows
from tests.conftest import data_dir

JOBS = {
    "scan_raw": jobs.scan_raw_observations,
    "publish_view": jobs.publish_bronze_view,
    "publish_table": jobs.publish_decision_table,
}

BATCH_NAMES = sorted(
    name for name in oracle_queries() if not name.startswith("stream_")
    and name != "resume_refresh_after_stop"
)


def job_for(name):
    return JOBS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_NAMES)
def test_job_matches_sql(spark, duck_tables, name, scale):
    con = duck_tables(scale)
    expected = con.execute(oracle_queries()[name]).fetchall()
    df = job_for(name)(spark, data_dir(scale))
    actual = df.collect()
    assert diff_rows(actual, expected, ordered=name in ORDERED_RESULTS) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_coverage_is_within_five_percent(spark, duck_tables, scale):
    from regimekit.operators.gold import EXACT_INDICATOR_COVERAGE_SQL

    exact = dict(duck_tables(scale).execute(EXACT_INDICATOR_COVERAGE_SQL).fetchall())
    approx = {
        r.month: r.approx_series_count
        for r in jobs.approx_indicator_coverage(spark, data_dir(scale)).collect()
    }
    assert set(approx) == set(exact)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n
