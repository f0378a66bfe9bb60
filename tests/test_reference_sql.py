"""Every job with reference SQL gives the same rows as that SQL, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir
from tillroll import jobs
from tillroll.sql import oracle_queries

SORTED_JOBS = {"profit_by_year", "profit_by_year_category", "profit_by_customer", "profit_by_customer_year", "top_customers_by_profit", "customer_lifetime_value"}


def _folders():
    base = os.environ.get("TEST_DATA_DIR", "").rstrip("/")
    out = [f"{base}/sf0.01"]
    odd = os.path.join(base, "odd") if base else ""
    if odd and os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir()
    df = getattr(jobs, name)(spark, folder)
    cols, expected = rows_of_duckdb(oracle_queries()[name], folder)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected, ordered=name in SORTED_JOBS)
