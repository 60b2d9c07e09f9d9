"""Typed requests, complaint links, the row audit, recurring faults and slice facts against plain Python versions."""

import datetime as dt
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from transitlens.operators import request_activities
from transitlens.operators.faults import recurring_faults
from transitlens.operators.request_activities import activity_link, clean_requests, rejected_requests
from transitlens.operators.row_audit import row_outcomes, with_drop_reason
from transitlens.plans import jobs
from transitlens.sources.incident_csv import read_incident_csv, write_incident_csv

REQUEST = ("id_unique", "dds_date_creation", "nature", "acti_nom", "arrondissement", "provenance_originale", "loc_lat", "loc_long",
           "date_derniere_action", "source_extract")


def requests(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in REQUEST) for r in rows], ", ".join(f"{c} string" for c in REQUEST))


def test_clean_requests(spark):
    stamp = "2021-03-04T05:06:07"
    log = requests(spark, [
        {"id_unique": "a", "dds_date_creation": stamp, "nature": "Requete", "source_extract": "current", "loc_lat": " 45.5 ", "loc_long": "0", "acti_nom": "new"},
        {"id_unique": "a", "dds_date_creation": stamp, "nature": "Plainte", "source_extract": "archive", "acti_nom": "old"},
        {"id_unique": "a", "dds_date_creation": "inconnu", "source_extract": "later"},
        {"id_unique": "b", "dds_date_creation": "2021-02-30T09:15:00", "source_extract": "current"},
        {"id_unique": "A", "dds_date_creation": "2021-03-04 05:06:07", "nature": "requete", "source_extract": "archive", "loc_lat": "x", "date_derniere_action": stamp},
        {"id_unique": "A", "dds_date_creation": "2021-03-04 05:06:07", "nature": "requete", "source_extract": "archive", "loc_lat": "x", "date_derniere_action": stamp}])
    got = {r.id_unique: r for r in clean_requests(log).collect()}
    when = dt.datetime(2021, 3, 4, 5, 6, 7)
    assert got.keys() == {"a", "A"}
    assert got["a"][1:] == (when, None, "Requete", True, "new", None, None, 45.5, None, "current")
    assert got["A"][1:] == (when, when, "requete", False, None, None, None, None, None, "archive")
    assert sorted(r.id_unique for r in rejected_requests(log).collect()) == ["a", "b"]
    assert clean_requests(log.limit(0)).count() == 0


def test_longer_request_logs_have_more_tasks(spark, monkeypatch):
    """Rows are dealt out before they are sorted, so a task's share does not grow with the log."""
    monkeypatch.setattr(request_activities, "ROWS_A_TASK", 50)
    for n in (40, 1000):
        log = requests(spark, [{"id_unique": str(i // 2), "dds_date_creation": "2021-03-04T05:06:07", "source_extract": "ab"[i % 2]} for i in range(n)])
        cleaned = clean_requests(log)
        assert cleaned.rdd.getNumPartitions() == -(-n // 50)
        assert [r.source_extract for r in cleaned.collect()] == ["b"] * (n // 2)


def test_activity_link(spark):
    rng = np.random.default_rng(1)
    first = dt.date(2021, 1, 1)
    series = {first + dt.timedelta(i): int(rng.integers(0, 9)) for i in range(80) if i % 11}
    trimmed = spark.createDataFrame(list(series.items()), "date date, incident_count long")
    counts = {name: {d: int(rng.integers(0, 4)) + (n if name == "linked" else 0) for d, n in series.items()} for name in ("linked", "other", None)}
    counts["steady"] = {next(iter(series)): 1}
    rows = [(name, d) for name, days in counts.items() for d, n in days.items() for _ in range(n)]
    outside = [("outside", first - dt.timedelta(1)), ("linked", first - dt.timedelta(1))]
    got = {r.acti_nom: r for r in activity_link(spark.createDataFrame(rows + outside, "acti_nom string, date date"), trimmed).collect()}
    pairs = [(d, d - dt.timedelta(7)) for d in series if d - dt.timedelta(7) in series]
    assert got.keys() == counts.keys()
    for name, days in counts.items():
        changes = [(days.get(d, 0) - days.get(w, 0), series[d] - series[w]) for d, w in pairs]
        expected = pd.DataFrame(changes).corr(method="spearman").iloc[0, 1]
        assert (got[name].complaint_count, got[name].pairs) == (sum(days.values()), len(pairs))
        assert got[name].r == (pytest.approx(expected) if expected == expected else None)
    few = activity_link(spark.createDataFrame(rows, "acti_nom string, date date"), trimmed.where("date < '2021-01-20'")).collect()
    assert few and all(r.r is None for r in few)


def test_slice_facts_add_up_to_slices(spark, small_dir):
    facts = jobs.slice_facts(spark, small_dir)
    assert facts.agg(F.sum("incident_count")).first()[0] == jobs._a(spark, small_dir).incidents.count()
    assert facts.select("date", "line_name", "cause").distinct().count() == facts.count()
    sel = jobs.slices.Slice(line="Orange", cause="Clientèle", weather="Any flag", calendar="Weekend")
    chosen = facts.where("line_name = 'Orange' and cause = 'Clientèle' and any_weather_flag and is_weekend")
    incidents = jobs.filter_incidents(spark, small_dir, sel)
    total = incidents.agg(F.count("*"), F.sum("duration_min"), F.count("duration_min")).first()
    assert tuple(chosen.agg(F.sum("incident_count"), F.sum("disruption_min"), F.sum("timed_count")).first()) == tuple(total) and total[0] > 0


def test_incident_files_round_trip(spark, tmp_path):
    # Made up for the test: separators, quotes, line breaks and characters that the file's encoding lacks.
    texts = ['a;b', 'say "hi"', "one\ntwo", "one\r\ntwo", " spaced ", "back\\slash", '\\"', "œuvre – 5 €", "﻿x", "é 🙂 \x81 日", None, "", "x" * 30000]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "n string, text string")
    write_incident_csv(rows, f"{tmp_path}/log")
    got = {int(r.n): r.text for r in read_incident_csv(spark, f"{tmp_path}/log").collect()}
    assert [got[i] or "" for i in range(len(texts))] == [*texts[:8], "?x", "é ? ? ?", "", "", texts[-1]]
