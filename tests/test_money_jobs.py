"""Jobs on money flows against their reference SQL."""

import os

import pytest

from kosha.plans import money_jobs as jobs
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["flagged_money_trail", "fraud_cases", "circular_payments"])
def test_job_matches_reference_sql(spark, folder_name, name):
    folder = os.path.join(data_root(), folder_name)
    rows = duck(folder).execute(getattr(jobs, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(getattr(jobs, name)(spark, folder), rows)


def test_risk_scores_cover_customers_once(spark, sf001):
    got = jobs.network_risk_scores(spark, sf001).toPandas()
    assert not got.CustomerID.duplicated().any() and got.CustomerID.notna().all()
    assert got.network_score.between(0, 100).all() and (got.network_score != got.own_score).any()
