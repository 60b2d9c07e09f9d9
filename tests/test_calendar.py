import datetime as dt

from transitlens.operators.calendar import calendar_dimension, event_days

EV = "start_date date, end_date date, event_name string"


def test_event_days_are_distinct_and_inclusive(spark):
    w = spark.createDataFrame([
        (dt.date(2019, 7, 1), dt.date(2019, 7, 3), "Jazz"),
        (dt.date(2019, 7, 1), dt.date(2019, 7, 3), "Jazz"),      # listed twice
        (dt.date(2019, 7, 3), dt.date(2019, 7, 4), "Fireworks"),  # starts on the other's last day
        (dt.date(2019, 7, 9), dt.date(2019, 7, 8), "Reversed"),
    ], EV)
    got = sorted(tuple(r) for r in event_days(w).collect())
    assert got == [
        (dt.date(2019, 7, 1), "Jazz"),
        (dt.date(2019, 7, 2), "Jazz"),
        (dt.date(2019, 7, 3), "Fireworks"),
        (dt.date(2019, 7, 3), "Jazz"),
        (dt.date(2019, 7, 4), "Fireworks"),
    ]


def test_calendar_dimension(spark):
    daily = spark.createDataFrame([(dt.date(2018, 12, 30),), (dt.date(2019, 6, 30),), (dt.date(2019, 7, 5),)],
                                  "date date")
    hol = spark.createDataFrame([(dt.date(2019, 1, 1), "New Year"), (dt.date(2019, 7, 1), "Canada Day")],
                                "date date, holiday_name string")
    win = spark.createDataFrame([(dt.date(2019, 7, 1), dt.date(2019, 7, 2), "Jazz"),
                                 (dt.date(2019, 6, 28), dt.date(2019, 7, 1), "Fireworks")], EV)
    games = spark.createDataFrame([(dt.date(2019, 7, 2), "TOR", "regular", "2019")],
                                  "date date, opponent string, game_type string, season_id string")
    cal = {r.date: r for r in calendar_dimension(daily, hol, win, games, dt.date(2019, 1, 1)).collect()}
    assert min(cal) == dt.date(2019, 1, 1) and max(cal) == dt.date(2019, 7, 5)
    assert len(cal) == (dt.date(2019, 7, 5) - dt.date(2019, 1, 1)).days + 1
    jul1 = cal[dt.date(2019, 7, 1)]
    assert (jul1.is_holiday, jul1.event_name, jul1.activity_index) == (True, "Fireworks; Jazz", 5)
    jul2 = cal[dt.date(2019, 7, 2)]
    assert (jul2.is_home_game, jul2.opponent, jul2.game_type, jul2.activity_index) == (True, "TOR", "regular", 3)
    fri = cal[dt.date(2019, 7, 5)]
    assert (fri.is_weekend, fri.event_name, fri.holiday_name, fri.opponent) == (False, "", "", "")
    assert cal[dt.date(2019, 6, 29)].activity_index == 4  # Saturday with an event
    assert all(v is not None for r in cal.values() for v in r)


def test_fixed_day_calendar_differs_only_in_holidays(spark, small_dir):
    from transitlens.plans import jobs
    got = {r.date: r for r in jobs.fixed_day_calendar(spark, small_dir).collect()}
    other = {r.date: r for r in jobs.calendar_dimension(spark, small_dir).collect()}
    assert got.keys() == other.keys()
    names = {f"{d:%m-%d}": r.holiday_name for d, r in got.items() if r.is_holiday}
    assert len(names) == 6 and names["06-24"] == "Saint-Jean-Baptiste Day" and names["12-26"] == "Boxing Day"
    for d, r in got.items():
        assert (r.event_name, r.is_home_game, r.is_weekend) == (other[d].event_name, other[d].is_home_game, other[d].is_weekend)
        assert r.activity_index == r.is_weekend + 2 * r.is_holiday + 3 * r.is_major_event and (r.holiday_name != "") == r.is_holiday


def test_reliability_of_chosen_years_keeps_the_scores(spark, small_dir):
    from transitlens.plans import jobs
    every = {r.date: r.reliability_score for r in jobs.reliability_daily(spark, small_dir).collect()}
    last = sorted({d.year for d in every})[-3:]
    latest = {r.date: r.reliability_score for r in jobs.reliability_chosen_years(spark, small_dir).collect()}
    assert latest == {d: s for d, s in every.items() if d.year in last}
    assert jobs.reliability_chosen_years(spark, small_dir, []).count() == 0
