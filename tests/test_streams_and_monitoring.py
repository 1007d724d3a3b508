"""Streaming jobs against their batch twins, bus decoding, the decision sink and drift tests."""

from __future__ import annotations

import datetime
import os
import re
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from effectlab.plans import events as plan_events
from effectlab.sources.tables import  read_table


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"effectlab-{prefix}-")


def ks_brute(a, b):
    a, b = np.sort(a), np.sort(b)
    v = np.concatenate([a, b])
    return np.max(np.abs(np.searchsorted(a, v, "right") / len(a) - np.searchsorted(b, v, "right") / len(b)))


def test_watermark_recovery_agrees_with_lateness_report(spark, sf001):
    late = {r["log"]: r for r in plan_events.event_lateness_report(spark, sf001).collect()}
    rec = plan_events.watermark_recovery(spark, sf001).collect()
    for log, r in late.items():
        rows = sorted((x for x in rec if x["log"] == log), key=lambda x: x["watermark_seconds"])
        assert rows[0]["watermark_seconds"] == 600.0
        assert (rows[0]["n_rows"], rows[0]["n_late"], rows[0]["n_recovered"]) == (r["n_rows"], r["n_late"], 0)
        assert [x["n_late"] for x in rows] == sorted((x["n_late"] for x in rows), reverse=True)
        # rows stay late at the longest watermark exactly when the worst lateness exceeds it
        assert (rows[-1]["n_late"] > 0) == (r["max_lateness_seconds"] > rows[-1]["watermark_seconds"])
