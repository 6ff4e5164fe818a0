"""How long money stays in accounts, against a queue simulated for each account."""

import os
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from kosha.operators.movements import SIGNS, holding_times
from kosha.plans.money_jobs import money_holding_times
from kosha.plans.reference_sql import SILVER_CTE, with_ctes
from tests.conftest import assert_same_rows, data_root, duck

HOUR = 3_600_000_000


def simulated(moves):
    """``moves`` are (account, micros, kind, cents)."""
    queues, stats = defaultdict(deque), defaultdict(lambda: [0, 0, 0, 0])
    for account, at, kind, cents in sorted(moves, key=lambda m: (m[0], m[1], -SIGNS[m[2]])):
        queue, stat = queues[account], stats[account]
        if SIGNS[kind] > 0:
            queue.append([at, cents])
            stat[0] += cents
            continue
        while cents and queue:
            part = min(cents, queue[0][1])
            waited = at - queue[0][0]
            stat[1] += part
            stat[2] += part if waited <= 24 * HOUR else 0
            stat[3] += part * waited
            cents -= part
            queue[0][1] -= part
            if not queue[0][1]:
                queue.popleft()
    return [(a, *(Decimal(x) / 100 for x in s[:3]), s[3] / s[1] / HOUR if s[1] else None) for a, s in stats.items() if s[0]]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_queues(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    moves = duck(folder).execute(with_ctes(SILVER_CTE, """
        SELECT account_number, epoch_us(txn_timestamp), upper(rtrim(txn_type, ' ')) AS kind, CAST(CAST(amount AS DECIMAL(18,2)) * 100 AS BIGINT)
        FROM fact WHERE account_number IS NOT NULL AND txn_timestamp IS NOT NULL AND upper(rtrim(status, ' ')) = 'SUCCESS'
        AND CAST(amount AS DECIMAL(18,2)) > 0 AND kind IN ('DEPOSIT', 'SALARY', 'REFUND', 'WITHDRAWAL', 'UPI', 'CARD_SPEND')""")).fetchall()
    assert_same_rows(money_holding_times(spark, folder), simulated(moves))


def test_busy_account_ties_and_overdrafts(spark):
    # One account with most movements, several of them at the same moment, some beyond what came in.
    moves = [("hub", (i * 7 % 90) * HOUR, ("SALARY", "UPI", "WITHDRAWAL")[i % 3], 100 + i * 37 % 900) for i in range(600)]
    moves += [("a", 10 * HOUR, "DEPOSIT", 10000), ("a", 12 * HOUR, "UPI", 3000), ("a", 20 * HOUR, "UPI", 9000),
              ("b", 0, "UPI", 500), ("b", HOUR, "REFUND", 500), ("c", 0, "UPI", 5), ("d", 0, "SALARY", 5), ("d", 24 * HOUR, "UPI", 5)]
    rows = [(a, at, kind, cents / 100, " success "[1:]) for a, at, kind, cents in moves]
    rows += [("a", None, "UPI", 1.0, "SUCCESS"), (None, 0, "UPI", 1.0, "SUCCESS"), ("a", 0, "SALARY", None, "SUCCESS"),
             ("a", 0, "SALARY", 9.0, "FAILED"), ("a", 0, "SALARY", 9.0, None), ("a", 0, "OTHER", 9.0, "SUCCESS")]
    fact = spark.createDataFrame(rows, "account_number string, at long, txn_type string, amount double, status string").selectExpr(
        "*", "timestamp_micros(at) AS txn_timestamp")
    want = simulated(moves)
    assert ("a", Decimal(100), Decimal(100), Decimal(100), 7.6) in want
    assert_same_rows(holding_times(fact, 24), want)
    assert holding_times(fact.limit(0)).count() == 0
