"""Movement jobs against their reference SQL, and the learned ones against simple expectations."""

import datetime as dt
import os

import pytest

from kosha.plans import movement_jobs as jobs
from kosha.plans import report_jobs
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["dormant_account_reactivation", "split_payment_alerts", "account_balance_reconciliation",
                                  "file_delivery_audit"])
def test_job_matches_reference_sql(spark, folder_name, name):
    folder = os.path.join(data_root(), folder_name)
    rows = duck(folder).execute(getattr(jobs, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(getattr(jobs, name)(spark, folder), rows)


def test_forecast_is_no_worse_than_the_mean(spark, sf001):
    got = jobs.branch_cash_forecast(spark, sf001).toPandas()
    assert len(got) == got.BranchCode.nunique() * 42 and (got.forecast_amount >= 0).all()
    back = got[got.actual_amount.notna()]
    assert back.forecast_date.nunique() == 28
    past = report_jobs.atm_daily_withdrawals(spark, sf001).toPandas()
    past = past[past.txn_date < dt.date(2025, 6, 3)]
    mean = past.groupby(past.atm_id.str.split("-").str[0]).total_amount.sum().astype(float) / 153
    actual = back.actual_amount.astype(float)
    plain = ((back.BranchCode.map(mean).fillna(0) - actual) ** 2).sum()
    assert ((back.forecast_amount - actual) ** 2).sum() <= 1.1 * plain + 1


def test_silent_customers_score_higher(spark, sf001):
    got = jobs.customer_attrition_scores(spark, sf001).toPandas()
    assert not got.duplicated(["CustomerID", "as_of"]).any() and got.attrition_score.between(0, 1).all()
    known = got[got.went_silent.notna()]
    assert known.as_of.nunique() == 1
    means = known.astype({"went_silent": bool}).groupby("went_silent").attrition_score.mean()
    assert means[True] > means[False]
