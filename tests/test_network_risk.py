"""Network risk scores against a dense solution of the equations. All customers are made up."""

import random

import numpy as np

from kosha.operators.network_risk import network_scores


def dense_solution(own, links):
    customers = sorted({c for c in own} | {c for c, _, _ in links})
    places = sorted({p for _, p, _ in links})
    w = np.zeros((len(customers), len(places)))
    for c, p, weight in links:
        w[customers.index(c), places.index(p)] = weight
    b = np.array([own.get(c) or 0.0 for c in customers])
    total = w.sum(axis=1, keepdims=True)
    linked = total[:, 0] > 0
    mean = np.where(total > 0, w / np.where(total > 0, total, 1), 0) @ (w / w.sum(axis=0)).T
    solved = np.linalg.solve(np.eye(len(b)) - 0.5 * mean, np.where(linked, 0.5 * b, b))
    return dict(zip(customers, solved))


def scores(spark, own, links):
    out = network_scores(spark.createDataFrame(list(own.items()), "customer string, own_score double"),
                         spark.createDataFrame(links, "customer string, place string, weight double")).collect()
    assert len({r.customer for r in out}) == len(out)
    return {r.customer: r.network_score for r in out}


def test_equals_dense_solution(spark):
    rng = random.Random(6)
    own = {f"c{i}": rng.choice([0.0, 0.0, 0.0, None, rng.random() * 100]) for i in range(80)}
    pairs = {(f"c{rng.randrange(60)}", f"d{rng.randrange(45)}") for _ in range(110)} | {(f"c{i}", f"own{i}") for i in range(0, 70, 2)}
    # A long chain, whose far end has a tiny score, and a customer known by links alone.
    pairs |= {(f"k{i}", f"chain{j}") for i in range(12) for j in (i, i + 1)} | {("only-linked", "d1")}
    own["k0"] = 90.0
    links = [(c, p, float(rng.randrange(1, 9))) for c, p in sorted(pairs)]
    got, want = scores(spark, own, links), dense_solution(own, links)
    assert got.keys() == want.keys()
    for c, value in want.items():
        assert abs(got[c] - value) <= 5e-5 * value + 1e-12 and 0 <= got[c] <= 100
    assert 0 < got["k11"] < 1e-3


def test_friends_of_mules_rank_above_others(spark):
    own = {"mule1": 100.0, "mule2": 80.0, "friend": 0.0, "stranger": 0.0, "alone": 40.0}
    got = scores(spark, own, [("mule1", "phone", 5.0), ("mule2", "phone", 3.0), ("friend", "phone", 1.0), ("stranger", "tablet", 1.0), ("alone", "laptop", 2.0)])
    assert got["friend"] > 30 and got["stranger"] == 0 and got["alone"] == 40


def test_nobody_shares_anything(spark):
    assert scores(spark, {"a": 5.0, "b": None}, []) == {"a": 5.0, "b": 0.0}
