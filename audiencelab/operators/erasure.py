"""Finding all rows of customers whose data must go."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelab.functions.rules import ASOF_RULES, CHURNED
from audiencelab.functions.time import date_lit


def person_key(customer_id: Column) -> Column:
    """The same text for every spelling of an id: case, spaces, prefix and leading zeros do not count."""
    return F.regexp_replace(F.lower(F.trim(customer_id)), "^(cust_)?0*", "")


def keys_to_erase(customers: DataFrame, requested: Sequence[str], as_of: dt.date) -> DataFrame:
    """Distinct ``person`` keys: who asked for it, and who churned before the winback period in all of their rows."""
    expired = (F.col("subscription_status") == CHURNED) & (
        F.col("status_change_date") < date_lit(as_of - dt.timedelta(days=ASOF_RULES.winback_days))
    )
    people = customers.where(F.col("customer_id").isNotNull()).groupBy(person_key(F.col("customer_id")).alias("person"))
    gone = people.agg(F.bool_and(F.coalesce(expired, F.lit(False))).alias("expired")).where("expired").select("person")
    asked = customers.sparkSession.createDataFrame([(r,) for r in requested], "id string").select(person_key(F.col("id")).alias("person"))
    return gone.unionByName(asked).distinct()


def mark_erased(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_person`` and ``_erased``; a NULL id is never erased."""
    marked = rows.withColumn("_person", person_key(F.col("customer_id")))
    found = keys.select(F.col("person").alias("_person"), F.lit(True).alias("_found"))
    return marked.join(found, "_person", "left").withColumn("_erased", F.coalesce("_found", F.lit(False))).drop("_found")
