"""Accounts that belong to one person, found through shared email addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.session import materialize

#: Digits at the end of a phone number that tell numbers apart, whatever their format.
PHONE_DIGITS = 10


def contact_points(customers: DataFrame) -> DataFrame:
    """Distinct ``customer_id`` and ``contact``: each usable email address and phone number in one spelling."""
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    contacts = F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone:"), F.right(digits, F.lit(PHONE_DIGITS)))),
    )
    return customers.select("customer_id", F.explode(F.array_compact(contacts)).alias("contact")).distinct()


def person_accounts(customers: DataFrame) -> DataFrame:
    """``customer_id``, ``person_id`` (the smallest id of the person) and ``accounts``, their number.

    Accounts with a common contact are one person's, and so are those that hang
    together over others. Every account first points to the smallest one it shares
    a contact with. Then each round takes the smallest pointer among the accounts
    of each contact, and lets accounts point where their pointer points, so a chain
    of n accounts takes about log2(n) rounds. Each round is stored.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    points = contact_points(customers.where(F.col("customer_id").isNotNull()))
    # Only contacts of several accounts link anything; each becomes links to its smallest account.
    smallest = materialize(points.groupBy("contact").agg(F.min("customer_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    links = points.join(smallest, "contact").where("customer_id <> first").select("customer_id", "first").distinct()
    links = materialize(links.unionByName(links.select(F.col("first").alias("customer_id"), F.col("customer_id").alias("first"))))
    people = materialize(links.groupBy("customer_id").agg(F.min("first").alias("other")).select("customer_id", F.least("customer_id", "other").alias("person_id")))
    while True:
        pointers = people.select(F.col("customer_id").alias("first"), F.col("person_id").alias("seen"))
        nearby = links.join(pointers, "first").groupBy("customer_id").agg(F.min("seen").alias("seen"))
        # What an account learns also holds for the one it pointed to so far.
        better = people.join(nearby, "customer_id").select("customer_id", "person_id", F.least("person_id", "seen").alias("new"))
        told = better.select("customer_id", "new").unionByName(better.select(F.col("person_id").alias("customer_id"), "new"))
        told = told.groupBy("customer_id").agg(F.min("new").alias("person_id"))
        ahead = told.select(F.col("customer_id").alias("person_id"), F.col("person_id").alias("next"))
        moved = materialize(told.join(ahead, "person_id").select("customer_id", F.least("person_id", "next").alias("person_id")))
        changed = moved.join(people.withColumnRenamed("person_id", "before"), "customer_id").where("person_id <> before").limit(1).count()
        people = moved
        if not changed:
            break
    found = ids.join(people, "customer_id", "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    sizes = materialize(found.groupBy("person_id").agg(F.count("*").alias("accounts")))
    return found.join(sizes, "person_id").select("customer_id", "person_id", "accounts")
