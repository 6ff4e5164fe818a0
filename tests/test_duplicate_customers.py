"""Customers with several ids, planted among families, fraud rings and namesakes."""

import random

from kosha.operators.duplicate_customers import duplicate_customers, things_of_fewer
from kosha.plans.insight_jobs import duplicate_customer_matching

PEOPLE = "CustomerID string, name string, city string"
BELONGINGS = "CustomerID string, kind string, value string"


def test_planted_duplicates(spark):
    # All names here are made up.
    random.seed(4)
    word = lambda: "".join(random.choice("KMNRSTV") + random.choice("AEIOU") for _ in range(random.randint(2, 4)))
    people, things, pairs = [], [], set()
    for i in range(900):
        people.append((f"c{i:04}", f"{word()} {word()}", random.choice(["PUNE", "DELHI", "KOCHI", None])))
        things += [(f"c{i:04}", k, f"{k}{i}") for k in ("account", "device", "handle")]
    for i in range(0, 300, 2):  # families: one account, two names
        things.append((f"c{i + 1:04}", "account", f"account{i}"))
    things += [(f"c{i:04}", "device", "ring") for i in range(300, 500)]
    for i in range(500, 620):  # the same person again, with half of the names misspelled
        old, new = people[i], f"d{i:04}"
        name = old[1] if i % 2 else old[1][:3] + "H" + old[1][3:]
        people.append((new, name, old[2]))
        things += [(new, "account", f"new{i}"), (new, "device", f"device{i}")] + ([(new, "handle", f"handle{i}")] if i % 3 else [])
        pairs.add((old[0], new))
    for i in range(620, 660):  # namesakes in one city who share nothing
        people.append((f"n{i:04}", people[i][1], people[i][2]))
        things += [(f"n{i:04}", k, f"{k}n{i}") for k in ("account", "device", "handle")]
    people += [("x1", None, None), ("x2", people[0][1], "ELSEWHERE")]
    rows = duplicate_customers(spark.createDataFrame(people, PEOPLE), spark.createDataFrame(things + things[:9] + [("x1", "device", None)], BELONGINGS)).collect()
    assert sorted(r.CustomerID for r in rows) == sorted(p[0] for p in people)
    found = {(r.PersonID, r.CustomerID) for r in rows if r.PersonID != r.CustomerID}
    assert len(found & pairs) >= 0.95 * len(pairs) and len(found & pairs) >= 0.95 * len(found)
    assert all((r.match_probability is not None) == (r.PersonID != r.CustomerID or any(r.CustomerID == a for a, _ in found)) for r in rows)


def test_many_ids_on_one_device_and_empty_tables(spark):
    people = spark.createDataFrame([(f"c{i:03}", "ASHA RAO" if i % 2 else None, "PUNE") for i in range(120)], PEOPLE)
    things = spark.createDataFrame([(f"c{i:03}", "device", "d") for i in range(120)], BELONGINGS)
    assert duplicate_customers(people, things).count() == 120
    assert duplicate_customers(people.limit(0), things).count() == 0
    assert duplicate_customers(people.limit(1), things.limit(0)).collect()[0][:] == ("c000", "c000", None)


def test_job_returns_each_customer_once(spark, sf001):
    got = duplicate_customer_matching(spark, sf001).toPandas()
    assert len(got) > 1000 and not got.CustomerID.duplicated().any()
    groups = got.groupby("PersonID").size()
    assert (groups > 1).mean() < 0.05


def test_a_hub_is_not_multiplied_by_its_own_things(spark):
    things = spark.createDataFrame([(c, "device", f"d{i}") for i in range(200) for c in ("hub", f"c{i}")], BELONGINGS)
    pairs = spark.createDataFrame([tuple(sorted(("hub", f"c{i}"))) for i in range(200)], "left string, right string")
    rows = things_of_fewer(pairs, things).collect()
    assert sorted((r.few, r.many, r.value) for r in rows) == sorted((f"c{i}", "hub", f"d{i}") for i in range(200))
