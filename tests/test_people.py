"""Persons behind customer ids, against hand-worked groups and a plain union of rows that share contact data."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import cleaning, people
from tillroll.schema import CUSTOMER_COLUMNS

CUSTOMER_DDL = ", ".join(f"{c} {'bigint' if c == 'customer_id' else 'string'}" for c in CUSTOMER_COLUMNS)
LINE_DDL = "order_id bigint, customer_id bigint, product_id bigint, order_date string, quantity bigint, price double"


def _customers(spark, rows):
    columns = {"customer_id": 0, "customer_name": 1, "email": 2, "phone": 3}
    return spark.createDataFrame([tuple(row[columns[c]] if c in columns else None for c in CUSTOMER_COLUMNS) for row in rows], CUSTOMER_DDL)


def _root(parent, node):
    while parent.setdefault(node, node) != node:
        parent[node] = node = parent[parent[node]]
    return node


def _people(customers):
    """Customer ids by person: each row is merged with all its keys, one after the other."""
    parent = {}
    for place, row in enumerate(customers):
        email = (row.email or "").strip(" \t\n\v\f\r").lower()
        digits = re.sub("[^0-9]", "", row.phone or "")
        keys = [("id", row.customer_id)] * (row.customer_id is not None) + [("email", email)] * bool(email)
        keys += [("phone", digits, row.customer_name)] * bool(digits and row.customer_name not in ("", "Unknown"))
        for key in keys:
            parent[_root(parent, key)] = _root(parent, ("row", place))
    found = defaultdict(set)
    for node in list(parent):
        if node[0] == "id":
            found[_root(parent, node)].add(node[1])
    return {customer: min(ids) for ids in found.values() for customer in ids}, {min(ids): len(ids) for ids in found.values()}


def test_ids_with_shared_contact_data_are_one_person(spark):
    # Made-up customers and sales.
    customers = _customers(
        spark,
        [
            (5, "Ann Ray", " ANN@example.com", None), (5, "Ann Ray", " ANN@example.com", None), (3, "A Ray", "ann@example.com\t", "555-1"),
            (None, "A Ray", "ray@example.com", "(5551)"), (9, None, "Ray@Example.com", ""),
            (6, None, None, "777"), (7, None, "", "777"), (8, "Bo", " ", "---"), (10, "Bo", None, "+"), (11, "Cy", None, "777"),
        ],
    )
    lines = spark.createDataFrame(
        [
            (1, 5, 1, None, 2, 1.5), (2, 3, 1, None, 1, 1.0), (3, 9, 1, None, 1, None), (4, 6, 1, None, 1, 4.0),
            (5, 77, 1, None, None, 4.0), (6, None, 1, None, 1, 2.0), (7, None, 1, None, 1, 3.0),
        ],
        LINE_DDL,
    )
    found = people.profit_by_person(cleaning.raw_customers(customers), lines)
    assert Counter(tuple(row) for row in found.collect()) == Counter(
        [(3, 3, "A Ray", Decimal("4.00")), (6, 1, "Unknown", Decimal("4.00")), (77, 1, None, None), (None, 0, None, Decimal("5.00"))]
    )


def test_long_chains_and_hot_keys_end_as_one_person(spark):
    chain = list(range(400))
    random.Random(1).shuffle(chain)
    links = [(f"c{member}", f"k{place + step}") for place, member in enumerate(chain) for step in (0, 1)]
    links += [(f"h{member}", "hot") for member in range(500)] + [("alone", "only")]
    found = people.linked_members(spark.createDataFrame(links, "member string, key string")).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row.person].add(row.member)
    assert sorted(len(group) for group in groups.values()) == [400, 500]
    assert len(found) == 900


def test_no_customers_and_no_lines(spark):
    nobody, nothing = cleaning.raw_customers(_customers(spark, [])), spark.createDataFrame([], LINE_DDL)
    assert people.profit_by_person(nobody, nothing).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_persons_equal_a_plain_union(spark, size):
    folder = f"{data_dir()}/{size}"
    person, sizes = _people(jobs.raw_customer_rows(spark, folder).collect())
    profit = defaultdict(lambda: None)
    for customer, total in jobs.customer_lifetime_value(spark, folder).select("customer_id", "gross_sales").collect():
        who = person.get(customer, customer)
        profit[who] = total if profit[who] is None else profit[who] + (total or 0)
    found = {row.person_id: (row.customer_ids, row.total_profit) for row in jobs.profit_by_person(spark, folder).collect()}
    without_id = found.pop(None, None)
    assert found == {who: (sizes.get(who, 1), total) for who, total in profit.items()}
    assert without_id is None or without_id[0] == 0
