"""One-pass variants equal the operators that join to the trimmed daily flags."""

import os

from transitlens.operators import profiles
from transitlens.operators.weather import FLAG_COLUMNS
from transitlens.plans import jobs


def test_duration_weather_lift_trimmed_equals_join_to_trimmed_flags(spark, data_root):
    a = jobs._a(spark, os.path.join(data_root, "odd"))
    joined = profiles.duration_weather_lift(a.incidents, a.trimmed_flags, FLAG_COLUMNS, a.config)
    one_pass = profiles.duration_weather_lift_trimmed(a.incidents, a.weather, FLAG_COLUMNS, a.config)
    assert one_pass.columns == joined.columns
    got, expected = sorted(one_pass.collect()), sorted(joined.collect())
    assert got and got == expected
