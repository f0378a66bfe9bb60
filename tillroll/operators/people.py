"""Real customers: customer ids that belong to one person because they share contact data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import order_price
from tillroll.functions.text import trim_whitespace
from tillroll.operators.cleaning import UNKNOWN_NAME
from tillroll.operators.enrich import SUM_TYPE


def contact_keys(raw_customers: DataFrame) -> DataFrame:
    """Each customer row's `member` with every `key` that links it to other rows.

    Keys are the email (lower case, trimmed) and the phone's digits with the cleaned name; empty ones, and those
    with an unknown name, link nothing. A row's member is its customer id as text. A row without an id is a member
    by its own keys, since it can still link others.
    """
    email = F.nullif(F.lower(trim_whitespace(F.col("email"))), F.lit(""))
    digits = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    name = F.when(~F.col("customer_name").isin("", UNKNOWN_NAME), F.col("customer_name"))
    keys = F.array_compact(F.array(F.concat(F.lit("email "), email), F.concat(F.lit("phone "), digits, F.lit(" "), name)))
    member = F.coalesce(F.col("customer_id").cast("string"), F.concat(F.lit("without id: "), F.array_join(keys, "\n")))
    return raw_customers.select(member.alias("member"), F.explode(keys).alias("key")).distinct()


def linked_members(keys: DataFrame) -> DataFrame:
    """Map members that share keys, directly or through others, to one `person`.

    ``keys`` has the columns `member` and `key`. Members that share nothing don't appear.

    In each round every person joins the one that comes first among all who share a key with it, in an order that
    is drawn anew by hash. This leaves a fraction of the persons, even of a long chain, so the rounds grow with the
    logarithm of the largest group. Keys that only one person holds are dropped, so the tables shrink as well. A
    key shared by very many is a grouped minimum and a join, never one task's list.

    Each round is kept by ``checkpoint()``, for which the session needs a checkpoint folder.
    """
    links = _shared(keys.select(F.col("member").alias("person"), "key")).checkpoint()
    people = links.select(F.col("person").alias("member"), "person").distinct()
    draw = 0
    while not links.isEmpty():
        place = F.struct(F.xxhash64("person", F.lit(draw)).alias("place"), "person")
        first = links.groupBy("key").agg(F.min(place).alias("first"))
        joined = links.join(first, "key").groupBy("person").agg(F.min("first").getField("person").alias("joined")).checkpoint()
        people = _moved(people, joined).checkpoint()
        links = _shared(_moved(links, joined).distinct()).checkpoint()
        draw += 1
    return people


def _moved(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows with each person replaced by the one it joined, if any."""
    person = F.coalesce("joined", "person").alias("person")
    return rows.join(joined, "person", "left").select(*[person if c == "person" else c for c in rows.columns])


def _shared(links: DataFrame) -> DataFrame:
    """The links of keys that several persons hold."""
    several = links.groupBy("key").agg(F.min("person").alias("least"), F.max("person").alias("most")).where("least < most")
    return links.join(several.select("key"), "key", "left_semi")


def _known_first(name: Column) -> Column:
    """A name of the group, an unknown one only if there is no other."""
    return F.coalesce(F.min(F.when(~name.isin("", UNKNOWN_NAME), name)), F.min(name)).alias("customer_name")


def profit_by_person(raw_customers: DataFrame, raw_order_lines: DataFrame) -> DataFrame:
    """Total profit per person with an order line; see :func:`contact_keys` for what makes ids one person.

    Columns: person_id (the smallest of the person's ids), customer_ids (how many there are), customer_name (one of
    the person's names, NULL for an id that no customer row has) and total_profit. All lines without a customer id
    form one row with a NULL person_id. Each line counts once, however often its customer is repeated.
    """
    profit = (order_price(F.col("price")) * F.col("quantity")).cast(SUM_TYPE)
    sold = raw_order_lines.groupBy("customer_id").agg(F.sum(profit).cast(SUM_TYPE).alias("profit"), F.lit(True).alias("ordered"))
    known = raw_customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(_known_first(F.col("customer_name")))
    ids = known.join(sold, "customer_id", "full").withColumn("member", F.col("customer_id").cast("string"))
    people = linked_members(contact_keys(raw_customers))
    return (
        ids.join(people, "member", "left")
        .groupBy(F.coalesce("person", "member").alias("person"))
        .agg(
            F.min("customer_id").alias("person_id"),
            F.count("customer_id").alias("customer_ids"),
            _known_first(F.col("customer_name")),
            F.sum("profit").cast(SUM_TYPE).alias("total_profit"),
            F.max("ordered").alias("ordered"),
        )
        .where("ordered")
        .drop("person", "ordered")
    )
