"""Segment membership on every date of a period, and what becomes of those who enter.

Each log is first reduced to one row per customer and day. The trailing windows of
any date are then differences of two running totals over these days, so 200 dates
cost about as much as one. Only customers who held a consent and a status at all
are spread over the dates, after all shuffles, within the partition that holds them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.functions.rules import ASOF_RULES, CHURNED, SEGMENT_FLAGS, eligible_rule, flag, segment_flags
from audiencelab.functions.time import date_lit, days_before, in_window, parse_anchor
from audiencelab.operators.metrics import DELIVERED, LOGIN, OPENED, SUPPORT_TICKET, open_rate
from audiencelab.operators.standing import consenting_on, status_on

#: The longest window of any rule.
LONGEST_WINDOW = 90
#: Customers that one task spreads over all dates; about 110 KB each for 285 dates.
CUSTOMERS_PER_TASK = 2_000
_COUNTS = ("logins", "tickets", "active", "delivered", "opened")
_FIELDS = [c for name in _COUNTS for c in (name, f"{name}_at_midnight")]


def _day(day: Column, status: Column | None = None, consenting: Column | None = None, **counts: Column) -> Column:
    """What is known of a customer and a day; counts that are not given are 0."""
    held = F.lit(None).cast("struct<status:string,valid_from:date>") if status is None else F.struct(status["status"], status["valid_from"])
    consent = F.lit(None).cast("boolean") if consenting is None else consenting
    numbers = [counts.get(name, F.lit(0)).cast("long").alias(name) for name in _FIELDS]
    return F.struct(day.alias("day"), held.alias("held"), consent.alias("has_consent"), *numbers)


def _by_day(rows: DataFrame, ts: str, first: dt.date, last: dt.date, counts: dict[str, Column], out: str) -> DataFrame:
    """One row per customer: an array of its days with the number of matching rows.

    A window that ends at a date's midnight takes in rows of just that moment,
    so these are counted apart, too.
    """
    rows = rows.where(F.col("customer_id").isNotNull() & in_window(F.col(ts), parse_anchor(first), parse_anchor(last)))
    day = F.to_date(ts)
    at_midnight = day.cast("timestamp_ntz") == F.col(ts)
    sums = [F.count_if(c).alias(name) for name, c in counts.items()]
    sums += [F.count_if(c & at_midnight).alias(f"{name}_at_midnight") for name, c in counts.items()]
    daily = rows.groupBy("customer_id", day.alias("day")).agg(*sums)
    counted = {name: F.col(name) for name in _FIELDS if name in daily.columns}
    return daily.groupBy("customer_id").agg(F.collect_list(_day(F.col("day"), **counted)).alias(out))


def membership_daily(
    customers: DataFrame,
    events: DataFrame,
    interactions: DataFrame,
    periods: DataFrame,
    consents: DataFrame,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """One row for each date and customer who is eligible or a winback target on it, with all flags.

    ``customers``, ``events`` and ``interactions`` are staged; ``periods`` and
    ``consents`` come from ``status_periods`` and ``consent_periods``. Nothing
    later than a date's midnight counts on it. A plan rule holds if any row of
    the customer has the plan.
    """
    start = days_before(parse_anchor(first), LONGEST_WINDOW).date()
    kind, stage = F.col("event_type"), F.col("interaction_type")
    event_days = _by_day(
        events, "event_ts", start, last, {"logins": kind == LOGIN, "tickets": kind == SUPPORT_TICKET, "active": F.lit(True)}, "event_days"
    )
    sent = interactions.where(stage.isin(DELIVERED, OPENED))
    send_days = _by_day(sent, "interaction_ts", start, last, {"delivered": stage == DELIVERED, "opened": stage == OPENED}, "send_days")
    plans = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set("subscription_plan").alias("plans"))
    known = plans.join(periods, "customer_id").join(consents, "customer_id")
    known = known.join(event_days, "customer_id", "left").join(send_days, "customer_id", "left")

    # Each row becomes one for every date, so the few that there are now are dealt to all tasks first,
    # and to more tasks where there are more customers, as each one sorts all that it has. With just as many
    # tasks as the joins have, Spark would leave this step out and merge the small partitions into a few tasks.
    joined_in = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(joined_in + 1, math.ceil(customers.count() / CUSTOMERS_PER_TASK))
    known = known.repartition(tasks, "customer_id")
    # Every date once with what was held on it, besides the days on which something happened.
    lead_in = F.transform(F.sequence(date_lit(start), date_lit(first - dt.timedelta(days=1))), lambda day: _day(day))
    dates = F.transform(F.sequence(date_lit(first), date_lit(last)), lambda day: _day(day, status_on(day), consenting_on(day)))
    days = F.concat(F.coalesce("event_days", F.slice(lead_in, 1, 0)), F.coalesce("send_days", F.slice(lead_in, 1, 0)), lead_in, dates)
    spread = known.select("customer_id", "plans", F.explode(days).alias("d")).select("customer_id", "plans", "d.*")
    dense = spread.groupBy("customer_id", "plans", "day").agg(
        F.max("held").alias("held"), F.max("has_consent").alias("has_consent"), *[F.sum(c).alias(c) for c in _FIELDS]
    )

    by_day = Window.partitionBy("customer_id").orderBy("day")
    until_now = by_day.rowsBetween(Window.unboundedPreceding, 0)
    seen = F.when(F.col("active") > 0, F.col("day"))
    running = dense.withColumns(
        {
            **{f"{name}_so_far": F.sum(F.least(name, F.lit(1)) if name == "active" else F.col(name)).over(until_now) for name in _COUNTS},
            "last_day": F.max(seen).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )

    def before(name: str, days: int) -> Column:
        """How much had come together ``days`` dates before."""
        return F.lag(f"{name}_so_far", days, 0).over(by_day)

    def trailing(name: str, days: int) -> Column:
        return before(name, 1) - before(name, days + 1) + F.col(f"{name}_at_midnight")

    active_now = F.least("active_at_midnight", F.lit(1))
    day = F.col("day")
    measured = running.select(
        "customer_id",
        day.alias("membership_date"),
        day.cast("timestamp_ntz").alias("as_of_timestamp"),
        "plans",
        "held",
        "has_consent",
        trailing("logins", 30).alias("logins_last_30_days"),
        trailing("logins", 14).alias("logins_last_14_days"),
        trailing("tickets", 90).alias("support_tickets_last_90_days"),
        (before("active", 1) - before("active", 15) + active_now).alias("active_days_last_14_days"),
        (before("active", 15) - before("active", 29)).alias("active_days_prior_14_days"),
        F.when(active_now > 0, 0).otherwise(F.datediff(day, "last_day")).alias("days_since_last_activity"),
        open_rate(trailing("opened", 60), trailing("delivered", 60)).alias("campaign_open_rate_last_60_days"),
    ).where(day >= date_lit(first))
    measured = measured.withColumns({"subscription_status": F.col("held.status"), "status_change_date": F.col("held.valid_from")})

    flags = segment_flags(ASOF_RULES, None, on_plan=lambda names: F.arrays_overlap("plans", F.array(*map(F.lit, names))))
    flags["is_winback_target"] = flags["is_winback_target"] & F.col("has_consent")
    judged = measured.select("customer_id", "membership_date", flag(eligible_rule()).alias("is_eligible"), *[c.alias(n) for n, c in flags.items()])
    return judged.where(F.col("is_eligible") | F.col("is_winback_target"))


def retention(membership: DataFrame, periods: DataFrame, first: dt.date, last: dt.date, days: int = 30) -> DataFrame:
    """Per segment and month of entry: how many entered, were in it ``days`` later, or had churned by then.

    An entry is a date on which a customer is in a segment and was not the day
    before; those of the first date, and those too late to look ahead, do not count.
    """
    day, names = F.unix_date("membership_date"), list(SEGMENT_FLAGS)
    held = sum((F.col(SEGMENT_FLAGS[name]).cast("int") * (1 << k) for k, name in enumerate(names)), F.lit(0))
    rows = membership.select("customer_id", "membership_date", day.alias("day"), held.alias("held"))
    customer = Window.partitionBy("customer_id").orderBy("day")  # at most a row for each date
    on = lambda offset: F.coalesce(F.max("held").over(customer.rangeBetween(offset, offset)), F.lit(0))
    rows = rows.withColumns({"held_before": on(-1), "held_later": on(days)})
    rows = rows.where((F.col("membership_date") > date_lit(first)) & (F.date_add("membership_date", days) <= date_lit(last)))
    entries = rows.where(F.col("held").bitwiseAND(F.bitwise_not("held_before")) != 0).select(
        "customer_id",
        "membership_date",
        "held_later",
        F.explode(F.array(*[F.struct(F.lit(n).alias("segment"), F.lit(1 << k).alias("bit")) for k, n in enumerate(names)])).alias("s"),
        F.col("held").bitwiseAND(F.bitwise_not("held_before")).alias("entered"),
    )
    entries = entries.where(F.col("entered").bitwiseAND(F.col("s.bit")) != 0).join(periods, "customer_id", "left")
    later = status_on(F.date_add("membership_date", days))["status"]
    out = entries.groupBy("s.segment", F.trunc("membership_date", "month").alias("entry_month")).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("held_later").bitwiseAND(F.col("s.bit")) != 0).alias("retained"),
        F.count_if(later == CHURNED).alias("churned"),
    )
    return out.withColumn("retention_rate", F.col("retained") / F.col("entries"))
