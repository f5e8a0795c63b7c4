"""A history of periods, kept current by comparing it with each new export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.functions.time import date_lit


def current_statuses(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``customer_id`` and ``status`` of an export, ids without one clear status and the ``reason``).

    An id may have several rows; NULL statuses are ignored beside others. Rows
    without an id belong to nobody and are set aside, too.
    """
    status = F.col("subscription_status")
    found = customers.groupBy("customer_id").agg(F.min(status).alias("status"), F.max(status).alias("_other"))
    reason = (
        F.when(F.col("customer_id").isNull(), "null_key")
        .when(F.col("status").isNull(), "missing_status")
        .when(F.col("status") != F.col("_other"), "contradictory_status")
    )
    found = found.withColumn("reason", reason)
    return found.where("reason IS NULL").select("customer_id", "status"), found.where("reason IS NOT NULL").select("customer_id", "reason")


def update_history(history: DataFrame, statuses: DataFrame, run_date: dt.date) -> DataFrame:
    """The history after a run: distinct ``customer_id``, ``status`` (lower case), ``valid_from``, ``valid_to``.

    Open periods whose status is no longer the customer's end on ``run_date``, and
    one with the new status begins unless it is open already. Periods that ended,
    and those of customers without an entry in ``statuses``, stay. The same
    export changes nothing a second time.
    """
    rows = history.select("customer_id", F.lower("status").alias("status"), "valid_from", "valid_to").distinct()
    new = statuses.withColumnRenamed("status", "new_status")
    is_open = F.col("valid_to").isNull()
    compared = rows.join(new, "customer_id", "left")
    ended = F.when(is_open & (F.col("status") != F.col("new_status")), date_lit(run_date)).otherwise(F.col("valid_to"))
    kept = compared.select("customer_id", "status", "valid_from", ended.alias("valid_to"))
    begun = statuses.join(rows.where(is_open).select("customer_id", "status"), ["customer_id", "status"], "left_anti")
    begun = begun.select("customer_id", "status", date_lit(run_date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return kept.unionByName(begun).distinct()
