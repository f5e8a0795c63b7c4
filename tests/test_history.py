"""Jobs that look back, against a day-by-day recount. Rows that are not from the tables are made up for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from audiencelab.operators import history
from audiencelab.plans.features import jobs as features
from oracle import duck

PKG = "audiencelab.plans.history"
DAY = dt.timedelta(days=1)


def statuses_by_day(source, date):
    rows = duck(source).execute(
        "SELECT customer_id, lower(status), valid_from FROM customer_status_history WHERE valid_from <= ? AND (valid_to IS NULL OR valid_to > ?)"
        " ORDER BY valid_from, lower(status) DESC", [date, date]
    )
    return {customer: status for customer, status, _ in rows.fetchall()}  # the last one counts


def test_history_closes_and_opens_periods(spark):
    date = dt.date
    old, run = date(2025, 1, 1), date(2025, 7, 15)
    kept = [("left", "active", old, date(2025, 3, 1)), ("unclear", "active", old, None), ("unset", "paused", old, None), ("absent", "active", old, None)]
    rows = [*kept, ("same", "Active", old, None), ("same", "active", old, None), ("moved", "active", old, None), ("two", "active", old, None), ("two", "churned", run, None), ("left", "churned", date(2025, 3, 1), None)]
    stored = spark.createDataFrame(rows, "customer_id string, status string, valid_from date, valid_to date")
    export = [("same", "active"), ("moved", "paused"), ("two", "churned"), ("two", None), ("unclear", "active"), ("unclear", "churned"), ("unset", None), ("new", "active"), ("left", "active"), (None, "active")]
    statuses, unclear = history.current_statuses(spark.createDataFrame(export, "customer_id string, subscription_status string"))
    assert {tuple(r) for r in unclear.collect()} == {("unclear", "contradictory_status"), ("unset", "missing_status"), (None, "null_key")}
    expected = {
        *kept,
        ("same", "active", old, None),
        ("moved", "active", old, run), ("moved", "paused", run, None),
        ("two", "active", old, run), ("two", "churned", run, None),
        ("new", "active", run, None),
        ("left", "churned", date(2025, 3, 1), run), ("left", "active", run, None),
    }
    once = history.update_history(stored, statuses, run)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected, key=str)
    again = history.update_history(once, statuses, run + DAY)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(expected, key=str)


def metrics_of(rows):
    return [c for c in next(iter(rows.values())).asDict() if c != "customer_id"]
