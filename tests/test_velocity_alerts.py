"""Velocity alerts of a stream that is stopped, restarted and fed some events again. All events are made up."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pandas as pd

from kosha.streaming.velocity_alerts import Velocity, raised_alerts, start_velocity_alerts

START = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def plain_alerts(events):
    """Alerts of (event_id, published_at, customer, amount) rows, from one customer's events at a time."""
    of = defaultdict(set)
    for event_id, at, customer, amount in events:
        if customer is not None:
            of[customer].add((at, event_id, amount))
    out = set()
    for customer, rows in of.items():
        last = None
        for at, event_id, _ in sorted(rows):
            window = [r for r in rows if at - r[0] < HOUR and r[:2] <= (at, event_id)]
            if len(window) >= 3 and (last is None or at - last >= HOUR):
                last = at
                out.add((event_id, customer, at, len(window), sum(Decimal(str(r[2])) for r in window)))
    return out


def test_alerts_come_once_across_restarts(spark, tmp_path):
    rng = random.Random(9)
    events = [(f"x{i}", START + dt.timedelta(minutes=m), "example", 10.25) for i, m in enumerate((0, 10, 20, 30, 80))]
    events += [(f"e{i}", START + dt.timedelta(minutes=rng.randrange(3000)), rng.choice(["a", "b", "c", None, *"defghijkl"]), rng.randrange(10**6) / 100)
               for i in range(700)]
    events.sort(key=lambda e: (e[1], e[0]))
    schema = "event_id string, published_at timestamp, topic string, body string"
    folder, stops = str(tmp_path / "events"), [0, 150, 151, 480, len(events)]
    for i, (first, last) in enumerate(zip(stops, stops[1:])):
        again = events[max(0, first - 40):first:3]
        rows = [(e, at, "t", json.dumps({"customer_id": c, "amount": a})) for e, at, c, a in again + events[first:last]]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        start_velocity_alerts(stream, str(tmp_path / "alerts"), str(tmp_path / "checkpoint")).awaitTermination()
        if i == 0:
            assert raised_alerts(spark, str(tmp_path / "alerts")).count() > 0
    got = [(r.event_id, r.CustomerID, r.alert_at.replace(tzinfo=dt.timezone.utc), r.events, r.total_amount)
           for r in raised_alerts(spark, str(tmp_path / "alerts")).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_alerts(events)
    assert [g[0] for g in got if g[1] == "example"] == ["x2"]


def test_redelivered_events_leave_the_state_alone():
    class State:
        value, updates = None, 0

        def get(self):
            return self.value

        def update(self, value):
            self.value, self.updates = value, self.updates + 1

    alerts = Velocity(3_600_000_000, 3)
    alerts.state = State()
    # Made-up events, the later one first.
    events = pd.DataFrame({"event_id": ["b", "a"], "at": [20, 10], "cents": [5, 7]})
    for _ in range(2):
        assert list(alerts.handleInputRows(("customer",), iter([events]), None)) == []
    assert alerts.state.updates == 1 and alerts.state.value == (20, "b", None, [10, 20], [7, 5])
