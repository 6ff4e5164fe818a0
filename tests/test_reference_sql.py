"""Each job with reference SQL returns the same rows as the SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from kosha.plans import (customer_jobs, fraud_jobs, ingest_jobs, lake_jobs, reference_sql, report_jobs)
from tests.conftest import assert_same_rows, data_root, duck

JOBS = {}
for module in (ingest_jobs, lake_jobs, fraud_jobs, customer_jobs, report_jobs):
    for name in reference_sql.ORACLES:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder_name, name):
    # "odd" is a small copy of the tables with NULLs, repeated rows and repeated keys.
    folder = os.path.join(data_root(), folder_name)
    df = JOBS[name](spark, folder)
    rows = duck(folder).execute(reference_sql.ORACLES[name]).fetchall()
    assert_same_rows(df, rows)
