"""Load of the streaming scorer, value of its decisions, and the combined A/B analysis, against plain computations."""

from __future__ import annotations

import datetime
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from effectlab.plans import monitoring

START = datetime.datetime(2024, 5, 1, 8, tzinfo=datetime.timezone.utc)
HOUR = 3600


def at(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


def plain_load(exposures: list[tuple], feed: list[tuple]) -> list[tuple]:
    arrived, decided = {}, {}
    for seen, rows in ((arrived, exposures), (decided, feed)):
        for user, second in rows:
            seen[user] = min(second, seen.get(user, second))
    hours = defaultdict(list)
    for user, second in arrived.items():
        hours[second // HOUR].append(user)
    out = []
    for hour, users in sorted(hours.items()):
        minutes = defaultdict(int)
        for u in users:
            minutes[arrived[u] // 60] += 1
        waits = [decided[u] - arrived[u] for u in users if u in decided]
        end = (hour + 1) * HOUR
        backlog = sum(s < end <= decided.get(u, -1) for u, s in arrived.items())
        quantiles = [pytest.approx(np.quantile(waits, p)) if waits else None for p in (0.5, 0.95)]
        out.append((at(hour * HOUR).timestamp(), len(users), max(minutes.values()), len(waits), *quantiles, backlog))
    return out


def test_load_covers_every_exposed_user(spark, sf001):
    hours = monitoring.scoring_load_report(spark, sf001).collect()
    events = monitoring.st.decode_bus(monitoring.read_table(spark, sf001, "bus_messages"))
    assert sum(r["n_users"] for r in hours) == events.where("reason is null and topic = 'exposures'").select("user_id").distinct().count()


def test_policy_values_of_the_feed(spark, sf001):
    rows = monitoring.targeting_policy_value(spark, sf001).collect()
    assert {r["policy"] for r in rows} == {"decisions", "treat_all", "treat_none", "random"}
    assert all(abs(r["dr_value"] - r["ipw_value"]) <= r["ipw_se"] for r in rows)
