"""Split payments against a plain sum over each payment's last 24 hours. All payments are made up."""

import random
from datetime import datetime, timedelta, timezone

from kosha.operators.movements import split_payments

DAY = timedelta(days=1)


def test_very_active_customers_match_plain_sums(spark):
    rng = random.Random(8)
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    moments = [start + timedelta(hours=6 * rng.randrange(40)) for _ in range(60)]
    paid = [("hub", t, rng.randrange(1, 2_000_000) / 100) for t in moments] + [
        ("edge", start, 30000.0), ("edge", start + DAY, 30000.0), ("near", start, 30000.0), ("near", start + DAY - timedelta(microseconds=1), 30000.0)]
    fact = spark.createDataFrame([(c, t, a, "SUCCESS") for c, t, a in paid] + [("hub", start, 40000.0, "FAILED"), ("hub", start, 60000.0, "SUCCESS"), (None, start, 1.0, "SUCCESS")],
                                 "customer_id string, txn_timestamp timestamp, amount double, status string")
    expected = {}
    for customer, at, _ in paid:
        total = sum(round(a * 100) for c, t, a in paid if c == customer and at - DAY < t <= at)
        if total > 5_000_000:
            peak, first = expected.get((customer, at.date()), (0, at))
            expected[customer, at.date()] = max(peak, total), min(first, at)
    out = split_payments(fact)
    got = {(r.CustomerID, r.alert_date): (int(r.peak_amount * 100), r.first_at.astimezone(timezone.utc)) for r in out.collect()}
    assert got == expected and len(got) > 3
    # A frame that slides from payment to payment would add up a day's payments anew for each of them.
    assert "RangeFrame, -" not in out._jdf.queryExecution().executedPlan().toString()
