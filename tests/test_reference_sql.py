"""Every report against its reference SQL, on the sf0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from lakegmv import jobs
from lakegmv.plans.sql import reference_sql
from tests.conftest import data_root
from tests.support import assert_same_rows, duckdb_rows, spark_rows

ORDERED = {"gmv_current_daily", "gmv_current_retractions", "gmv_as_of_period", "gmv_as_of_retractions",
           "gmv_restatement_diff", "purchase_audit_trail", "top_producers_by_year", "top_products_per_producer",
           "snapshot_run_summary", "run_anomalies", "gmv_from_logs", "gmv_as_of_rebuilt", "gmv_current_monthly",
           "missing_snapshot_runs", "gmv_current_rebuilt"}
SLOW = {"gmv_snapshot_backfill"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(reference_sql()) - SLOW))
def test_report_matches_reference_sql(spark, name, folder):
    root = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, root)
    cols, want = duckdb_rows(root, reference_sql()[name])
    assert df.columns == cols
    assert_same_rows(spark_rows(df), want, ordered=name in ORDERED)
