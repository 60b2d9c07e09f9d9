"""Burst alerts while files arrive in any order, with late rows, repeats and restarts."""

import contextlib
import datetime as dt
import io

import numpy as np
import pytest
from transitlens.plans import jobs
from transitlens.plans.analysis import Analysis

NAMES = {1: "Green", 2: "Orange", 4: "Yellow", 5: "Blue"}


def bursts(rows):
    """Runs of at least three distinct incidents, each at most 15 minutes after the one before."""
    found, lines = set(), {}
    for _, line, at in {(r.incident_id, r.line_id, dt.datetime.combine(r.date, dt.time()) + dt.timedelta(minutes=r.minute)) for r in rows}:
        lines.setdefault(line, []).append(at)
    for line, moments in lines.items():
        moments.sort()
        cuts = [i for i, (a, b) in enumerate(zip(moments, moments[1:]), 1) if b - a > dt.timedelta(minutes=15)]
        for a, b in zip([0, *cuts], [*cuts, len(moments)]):
            if b - a >= 3:
                found.add((line, NAMES[line], moments[a], moments[a + 2], moments[b - 1], b - a))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_of_a_whole_table(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = jobs.incident_burst_alerts(spark, folder).collect()
    assert {tuple(r) for r in rows} == bursts(Analysis(spark, folder, materialize=False).timed_incidents.collect()) and len(rows) == len(set(rows))
    assert {tuple(r) for r in jobs.incident_burst_alerts(spark, folder).collect()} == {tuple(r) for r in rows}
