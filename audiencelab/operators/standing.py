"""Status and consent as they were held on a date.

Both are turned into periods of whole days and gathered into one short array for
each customer, so that any number of dates can be judged without another join.
"Held on a date" means at its midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.functions.time import ts_lit


def first_midnight(ts: Column) -> Column:
    """The first date whose midnight is not before ``ts``."""
    day = F.to_date(ts)
    return F.when(day.cast("timestamp_ntz") == ts, day).otherwise(F.date_add(day, 1))


def status_periods(history: DataFrame) -> DataFrame:
    """``customer_id`` and ``periods``: status, ``valid_from`` and ``valid_to``, the ones that prevail first.

    Where periods overlap, the latest ``valid_from`` counts, then the smallest
    status. Statuses are staged (lower case, not trimmed).
    """
    rows = history.where(F.col("customer_id").isNotNull() & F.col("valid_from").isNotNull())
    rows = rows.select("customer_id", F.lower("status").alias("status"), "valid_from", "valid_to").distinct()
    age = (-F.unix_date("valid_from")).alias("age")
    return rows.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct(age, "status", "valid_from", "valid_to"))).alias("periods")
    )


def status_on(day: Column, periods: str = "periods") -> Column:
    """The period that holds on ``day`` (fields ``status`` and ``valid_from``), or NULL."""
    holds = F.filter(periods, lambda p: (p["valid_from"] <= day) & (p["valid_to"].isNull() | (p["valid_to"] > day)))
    return F.get(holds, F.lit(0))


def consent_periods(grants: DataFrame, revocations: DataFrame, purposes: DataFrame, until: dt.datetime) -> DataFrame:
    """``customer_id`` and ``consents``: the periods in which each purpose of the lookup was consented to.

    A customer consents to a purpose while the latest grant is later than every
    withdrawal; at equal times the withdrawal wins. Only what happened up to
    ``until`` counts. The last word of each day is found before anything is
    ordered, so a customer adds at most one row a day for each purpose.
    """
    said = grants.select("customer_id", "purpose_code", F.col("consent_ts").alias("ts"), F.lit(False).alias("withdrawn"))
    said = said.unionByName(
        revocations.select("customer_id", "purpose_code", F.col("revoked_ts").alias("ts"), F.lit(True).alias("withdrawn"))
    )
    said = said.where(F.col("customer_id").isNotNull() & (F.col("ts") <= ts_lit(until)))
    known = said.join(purposes.select("purpose_code").distinct(), "purpose_code", "left_semi")
    last_words = known.groupBy("customer_id", "purpose_code", first_midnight(F.col("ts")).alias("since")).agg(
        F.max(F.struct("ts", "withdrawn"))["withdrawn"].alias("withdrawn")
    )
    following = F.lead("since").over(Window.partitionBy("customer_id", "purpose_code").orderBy("since"))
    periods = last_words.withColumn("until", following).where(~F.col("withdrawn"))
    return periods.groupBy("customer_id").agg(F.collect_set(F.struct("since", "until")).alias("consents"))


def consenting_on(day: Column, consents: str = "consents") -> Column:
    """Whether any consent holds on ``day``; never NULL."""
    holds = F.exists(consents, lambda c: (c["since"] <= day) & (c["until"].isNull() | (c["until"] > day)))
    return F.coalesce(holds, F.lit(False))
