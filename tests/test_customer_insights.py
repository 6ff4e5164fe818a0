"""Spending levels, activity patterns and city matches against exhaustive searches."""

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from kosha.operators.activity_patterns import patterns_before
from kosha.operators.city_matches import match_cities
from kosha.operators.spending_levels import split_levels
from kosha.plans import insight_jobs as jobs
from kosha.plans.reference_sql import SILVER_CTE, with_ctes
from tests.conftest import assert_same_rows, data_root, duck


def best_split(series, shortest=4):
    """Try every split, fewest and earliest changes first."""
    squares = lambda part: ((part - part.mean()) ** 2).sum()
    n, whole = len(series), squares(series)
    splits = [c for k in range(n // shortest) for c in combinations(range(shortest, n), k)
              if all(b - a >= shortest for a, b in zip((0, *c), (*c, n)))]
    costs = [sum(map(squares, np.split(series, c))) + len(c) * whole / 4 for c in splits]
    return next(list(c) for c, cost in zip(splits, costs) if cost <= min(costs) + whole * 0.999e-9)


def test_levels_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    steps = np.repeat(rng.integers(0, 9, (60, 5)), 5, axis=1) * 1000.0
    series = np.vstack([steps, steps + rng.normal(0, 400, steps.shape), rng.integers(0, 3, (60, 25)), np.zeros((1, 25)), np.full((1, 25), 7.0),
                        np.tile([0.0] * 4 + [1.0] * 4, 4)[None, :25]])
    got = split_levels(series)
    assert got == [best_split(s) for s in series]
    assert any(len(c) >= 2 for c in got) and got[180] == got[181] == []


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_spending_level_changes(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    spending = defaultdict(lambda: np.zeros(25))
    for customer, week, total in duck(folder).execute(with_ctes(SILVER_CTE, """
            SELECT customer_id, date_diff('day', DATE '2025-01-06', CAST(txn_timestamp AS DATE)) // 7 AS week, sum(CAST(amount AS DECIMAL(18,2)))
            FROM fact WHERE customer_id IS NOT NULL AND upper(rtrim(txn_type, ' ')) IN ('WITHDRAWAL', 'UPI', 'CARD_SPEND')
            AND txn_timestamp >= '2025-01-06' AND txn_timestamp < '2025-06-30' GROUP BY ALL""")).fetchall():
        spending[customer][week] = total or 0
    # Every third customer, as the exhaustive search is slow.
    chosen = sorted(spending)[::3]
    want = []
    for customer in chosen:
        starts = best_split(spending[customer])
        means = [p.mean() for p in np.split(spending[customer], starts)]
        want += [(customer, dt.date(2025, 1, 6) + dt.timedelta(weeks=s), a, b) for s, a, b in zip(starts, means, means[1:])]
    got = jobs.spending_level_changes(spark, folder)
    assert_same_rows(got.filter(got.CustomerID.isin(chosen)), want)


def shown(pattern, sequence):
    rest = iter(sequence)
    return all(kind in rest for kind in pattern)


def common_patterns(first, second, least):
    """Grow patterns type by type and look for each in every sequence."""
    kinds, out, grown = {k for s in first for k in s}, [], [()]
    while grown:
        grown = [(*p, k) for p in grown for k in kinds if sum(shown((*p, k), s) for s in first) >= least]
        out += [(" > ".join(p), sum(shown(p, s) for s in first), sum(shown(p, s) for s in second)) for p in grown]
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_activity_before_fraud(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    con = duck(folder)
    con.execute("CREATE TEMP TABLE moments AS " + with_ctes(SILVER_CTE, """, flagged AS (
        SELECT customer_id, txn_timestamp, fraud_flags FROM silver_atm UNION ALL SELECT customer_id, txn_timestamp, fraud_flags FROM silver_upi)
        SELECT customer_id, min(txn_timestamp) AS moment FROM flagged WHERE len(fraud_flags) > 0 AND txn_timestamp >= '2025-02-05'
        AND customer_id IS NOT NULL GROUP BY 1"""))
    sequences = [[s for s, in con.execute(f"""
        SELECT array_agg(upper(rtrim(ActivityType, ' ')) ORDER BY ActivityAtUtc, ActivityKey, ActivityType) FROM customer_activity JOIN moments ON customer_id = CustomerID
        WHERE CAST(ActivityAtUtc AS TIMESTAMP) >= moment - INTERVAL {days + 7} DAYS AND CAST(ActivityAtUtc AS TIMESTAMP) < moment - INTERVAL {days} DAYS
        AND rtrim(ActivityType, ' ') <> '' GROUP BY CustomerID""").fetchall()] for days in (0, 28)]
    least = max(5, con.execute("SELECT count(*) / 100 FROM moments").fetchone()[0])
    assert_same_rows(jobs.activity_before_fraud(spark, folder), common_patterns(*sequences, least))


def test_planted_patterns(spark):
    moment = dt.datetime(2025, 5, 1)
    day = lambda n: moment - dt.timedelta(days=n)
    customers = [f"c{i}" for i in range(6)]
    events = [(c, kind, day(n)) for c in customers for n, kind in ((7, "reset "), (6, "LOGIN"), (5, None), (4, " "), (3, "LOGIN"), (1, "PAY"), (0, "LATE"), (30, "PAY"))]
    # One very active customer does not make a pattern.
    events += [("c0", "NOISE", day(5)) for _ in range(300)]
    activity = spark.createDataFrame([(*e, i) for i, e in enumerate(events)], "CustomerID string, ActivityType string, ActivityAtUtc timestamp, ActivityKey long")
    moments = spark.createDataFrame([(c, moment) for c in customers], "CustomerID string, moment timestamp")
    got = {r.pattern: (r.before_fraud, r.ordinary_week) for r in patterns_before(moments, activity).collect()}
    assert got["RESET > LOGIN > LOGIN > PAY"] == (6, 0) and got["PAY"] == (6, 6) and len(got) == 11
    assert patterns_before(moments.limit(0), activity).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_cities_match_reference_sql(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(jobs.location_city_matches(spark, folder), duck(folder).execute(jobs.LOCATION_CITY_MATCHES_SQL).fetchall())


def test_misspelled_cities(spark):
    cities = ["HYDERABAD", "New  Delhi", "PUNE", "PURI", "GOA", "", None, "VISAKHAPATNAM", "హైదరాబాద్"]
    names = [c for c in cities if c]
    rng = np.random.default_rng(5)
    places = ["", " ", "GOB", "goa ", "PUNI", "హైదరాబద్", "12.9,77.5", "x" * 5000]
    for _ in range(400):
        text = list(names[rng.integers(len(names))])
        for _ in range(rng.integers(5)):
            at = int(rng.integers(len(text))) if text else 0
            text[at:at + int(rng.integers(2))] = ["ABE దN"[rng.integers(6)]][:rng.integers(2)]
        places.append("".join(text))
    tidy = lambda s: " ".join(p for p in s.split(" ") if p).upper()

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    want = []
    for place in set(places):
        near = min(((d, c) for c in map(tidy, names) if (d := distance(tidy(place), c)) <= len(c) // 4), default=(None, None))
        want.append((place, places.count(place), near[1], near[0]))
    frame = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    assert_same_rows(match_cities(frame([*places, None], "location"), frame(cities, "City")), want)
    assert match_cities(frame(["PUNE"], "location"), frame([], "City")).collect()[0][1:] == (1, None, None)
