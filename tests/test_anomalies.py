"""Hours without events in the revenue alert."""

import datetime as dt

from eventlake.plans.monitoring import fill_silent_hours


def test_a_wrong_clock_does_not_fill_decades_of_hours(spark):
    hours = [dt.datetime(1970, 1, 1, 5), dt.datetime(2026, 3, 1, 5), dt.datetime(2026, 3, 1, 8), dt.datetime(2026, 4, 20, 8)]
    hourly = spark.createDataFrame([("a", h, 2.0) for h in hours], "app_id string, hour_start timestamp, revenue double")
    filled = {r.hour_start: r.revenue for r in fill_silent_hours(hourly, 28).collect()}
    assert {h for h, revenue in filled.items() if revenue} == set(hours)
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    near = {hours[0] + i * hour for i in range(28 * 24 + 1)} | {hours[1] - i * hour for i in range(28 * 24 + 1)}
    later = {hours[1] + i * hour for i in range((hours[3] - hours[1]) // hour + 1)}
    assert set(filled) == near | later and hours[3] - hours[2] == 50 * day
