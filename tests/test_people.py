"""Accounts of one person against a plain union of everything shared. Names and numbers are made up for the tests."""

import random
import re

import pytest

from audiencelab.operators.people import person_accounts
from audiencelab.plans.context import AudienceBuild


def people_by_hand(rows):
    group, seen = {r[0]: r[0] for r in rows}, {}
    for customer, email, phone in rows:
        digits = re.sub("[^0-9]", "", phone or "")
        for contact in ((email or "").strip().lower(), digits[-10:] if len(digits) >= 10 else ""):
            if contact:
                a, b = sorted((group[customer], group[seen.setdefault(contact, customer)]))
                if a != b:
                    group = {c: a if g == b else g for c, g in group.items()}
    sizes = list(group.values())
    return {c: (g, sizes.count(g)) for c, g in group.items()}


def found(customers):
    return {r.customer_id: (r.person_id, r.accounts) for r in person_accounts(customers).collect()}


def test_chains_and_spellings(spark):
    ids = list(range(10, 60))
    random.Random(2).shuffle(ids)
    # Neighbours share an email address and a phone number in turn.
    chain = [(f"L{a}", f"x{k // 2}@mail.example", f"555000{(k + 1) // 2:04d}") for k, a in enumerate(ids)]
    rows = [*chain, ("a", " Ünï@Mail.example\u00a0", None), ("b", "üNÏ@mail.example", "+1 (555) 123-4567"), ("c", " ", "555.1234567"), ("d", None, "123-4567"), ("e", "", "1234567"), ("c", None, None), ("c", "c@mail.example", None), ("f", "C@mail.example", None)]
    customers = spark.createDataFrame(rows, "customer_id string, email string, phone_number string")
    expected = people_by_hand(rows)
    assert found(customers) == expected
    assert expected["f"] == ("a", 4) and expected["d"] == ("d", 1) and expected["L30"] == ("L10", 50)
    assert found(customers.limit(0)) == {}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_customers_of_the_tables(spark, request, dataset):
    customers = AudienceBuild.from_dir(spark, request.getfixturevalue(dataset)).customers
    rows = [tuple(r) for r in customers.select("customer_id", "email", "phone_number").collect()]
    assert found(customers) == people_by_hand(rows)
