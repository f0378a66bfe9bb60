"""Questions about prices, customers and baskets, on small tables with hand-worked answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.test_merges import FULL, NO_EMAIL, ROW_DDL, _customer, _wb_row
from tests.test_merges import CUSTOMER_DDL
from tillroll.operators import baskets, cleaning, insights, merge, pricing, quality
from tillroll.plans import landing
from tillroll.schema import ORDER_LINE_COLUMNS, PRODUCT_COLUMNS
from tillroll.sources import order_files
from tillroll.sources.store import TableStore

LINE_DDL = "order_id bigint, customer_id bigint, product_id bigint, order_date string, quantity bigint, price double"
PRODUCT_DDL = ", ".join(f"{c} {'bigint' if c == 'product_id' else 'string'}" for c in PRODUCT_COLUMNS)


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


def test_revenue_takes_the_price_of_the_order_day(spark):
    # Made-up sales and prices: product 1 has price lists, 2 only stored rows, 3 nothing at all.
    lines = spark.createDataFrame(
        [
            (1, 1, 1, "9/3/2025", 1, None), (1, 1, 1, "10/3/2025", 2, None), (2, 1, 1, "12/03/2025", 4, None), (3, 1, 1, "20/3/2025", 8, None),
            (4, 1, 2, "1/1/2020", 3, None), (5, 1, 3, "1/1/2020", 5, None), (6, 1, 1, "2025-03-20", 100, None), (7, 1, 1, "20/3/2025", None, None),
            (8, 1, None, "20/3/2025", 9, None), (9, 1, 4, "11/3/2025", 6, None),
        ],
        LINE_DDL,
    )
    stored = spark.createDataFrame(
        [(1, "Pen", "a", "b", "5.00", "x", 1), (1, "Pen", "a", "b", "99.00", "y", 2), (2, "Cup", "a", "b", "2.005", "x", 3)],
        f"{PRODUCT_DDL}, _row int",
    ).withColumn("_file", F.lit("f"))
    with_price, without = ["product_id", "price_per_product"], ["product_id", "state"]
    # Two lists of one day: the later one holds all day. The list without prices changes none; 'tbd' counts as 0.
    uploads = [
        ("a.csv", _at(10, 8), 2, with_price, 1, "7.00"), ("b.csv", _at(10, 23), 2, with_price, 1, "3.00"), ("b.csv", _at(10, 23), 3, with_price, 1, "4.00"),
        ("c.csv", _at(11), 2, without, 1, None), ("d.csv", _at(15), 2, with_price, 1, "10.00"), ("e.csv", _at(11), 2, with_price, 4, "tbd"),
    ]
    prices = spark.createDataFrame(uploads, "file_name string, uploaded_at timestamp_ntz, line_number int, header array<string>, product_id bigint, price_per_product string")
    found = {r.product_id: tuple(r)[1:] for r in pricing.product_revenue_as_priced(lines, stored, prices).collect()}
    assert found == {
        1: (15, Decimal(1 * 5 + 2 * 4 + 4 * 4 + 8 * 10), Decimal(15 * 10)),
        2: (3, Decimal("6.03"), Decimal("6.03")),
        3: (5, Decimal(0), Decimal(0)),
        4: (6, Decimal(0), Decimal(0)),
    }


def test_history_has_a_version_for_each_change(spark):
    # Made-up customers and workbooks for the test.
    rows = [_customer(1, "Ann", "first@example.com", "Oldtown"), _customer(1, "Ann", "second@example.com", "Newtown"), _customer(2, "Bob", None, "Bay"), _customer(None, "Nobody", None, "Nowhere")]
    stored = spark.createDataFrame(rows, CUSTOMER_DDL).coalesce(1).withColumn("_file", F.lit("f")).withColumn("_row", F.monotonically_increasing_id())
    uploads = spark.createDataFrame(
        [
            _wb_row("a.xlsx", 1, 2, NO_EMAIL, "1", "Ann", None, "Oldtown"),  # says what is stored: no new version
            _wb_row("b.xlsx", 2, 2, FULL, "1", "Ann", "early@example.com", "Oldtown"),  # a later row of the file wins
            _wb_row("b.xlsx", 2, 3, FULL, " 1 ", "Ann", "new@example.com", "Oldtown"),
            _wb_row("c.xlsx", 3, 2, NO_EMAIL, "1", "Ann", None, "Bay"),  # the e-mail goes back to the stored one
            _wb_row("c.xlsx", 3, 3, NO_EMAIL, "7", "New", None, "Bay"),
            _wb_row("d.xlsx", 4, 2, FULL, "7", "New", None, "Bay"),  # NULL equals NULL
            _wb_row("d.xlsx", 4, 3, FULL, "x7", "Bad Id", None, "Bay"),
        ],
        ROW_DDL,
    )
    history = merge.customer_history(stored, uploads)
    found = sorted((r.customer_id, r.version, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.email, r.city) for r in history.collect())
    assert found == [
        (1, 1, None, 2, "first@example.com", "Oldtown"),
        (1, 2, 2, 3, "new@example.com", "Oldtown"),
        (1, 3, 3, None, "first@example.com", "Bay"),
        (2, 1, None, None, None, "Bay"),
        (7, 1, 3, None, None, "Bay"),
    ]
    latest = {tuple(r) for r in history.where("valid_to IS NULL AND customer_id <> 2").drop("version", "valid_from", "valid_to").select(*FULL).collect()}
    assert latest == {tuple(r) for r in merge.customer_upsert(stored, uploads).where("customer_id IN (1, 7)").collect()}


def test_pairs_count_orders_whatever_their_lines_and_parts(spark):
    # Made-up orders: 1 and 2 hold products 10 and 11, 3 holds 10 alone, 4 holds 40 products.
    orders = [(1, 10), (1, 10), (1, 11), (2, 11), (2, 10), (3, 10), (None, 10), (None, 11), (3, None), *((4, 100 + n) for n in range(40))]
    lines = spark.createDataFrame([(order, 1, product, "1/1/2024", 1 + n, 1.0) for n, (order, product) in enumerate(orders)], LINE_DDL)
    whole = {tuple(r) for r in baskets.products_bought_together(lines).collect()}
    assert {tuple(r) for r in baskets.products_bought_together(lines, products_together=7).collect()} == whole
    assert len(whole) == 1 + 40 * 39 // 2
    assert (10, 11, 2, 3, 2, 2 * 4 / 6) in whole and (100, 139, 1, 1, 1, 4.0) in whole


def test_unusual_quantities_use_the_exact_median(spark):
    # Made-up quantities; the medians are 2.5, 1 and 0.
    quantities = {1: [1, 2, 3, 50, None], 2: [1, 1, 19, 20, 1], 3: [0, 0, 100], None: [1, 1, 500]}
    lines = spark.createDataFrame([(n, n, p, "1/1/2024", q, 1.005) for p, found in quantities.items() for n, q in enumerate(found)], LINE_DDL)
    found = sorted((r.product_id, r.quantity, r.usual_quantity, r.profit) for r in insights.unusual_quantities(lines).collect())
    assert found == [(1, 50, 2.5, Decimal("50.50")), (2, 20, 1.0, Decimal("20.20"))]


def test_retention_counts_customers_once_a_month(spark):
    # Made-up orders: customers 1 and 2 start in January 2024, customer 3 in December 2023.
    days = [(1, "31/1/2024"), (1, "1/1/2024"), (1, "29/2/2024"), (2, "15/1/2024"), (2, "1/1/2025"), (1, "2/1/2025"), (3, "31/12/2023"), (3, "bad"), (None, "1/1/2020")]
    lines = spark.createDataFrame([(n, c, 1, day, 1, 1.0) for n, (c, day) in enumerate(days)], LINE_DDL)
    january, december = dt.date(2024, 1, 1), dt.date(2023, 12, 1)
    found = sorted(tuple(r) for r in insights.customer_retention(lines.union(lines)).collect())
    assert found == [(december, 0, 1, 1, 1.0), (january, 0, 2, 2, 1.0), (january, 1, 2, 1, 0.5), (january, 12, 2, 2, 1.0)]


def test_one_malformed_date_refuses_its_whole_file(spark):
    # Made-up records for the test.
    days = {"good": ["1/2/2024", None, "29/2/2024"], "iso": ["1/2/2024", "2024-02-01"], "short": ["1/2/24"], "empty": ["", "3/3/2024"], "late": ["30/2/2024"]}
    records = spark.createDataFrame(
        [(name, place, 1, 1, 1, day, 1, 1.0) for name, found in days.items() for place, day in enumerate(found)], f"file_name string, record_index int, {LINE_DDL}"
    )
    refused = order_files.refused_files(records)
    assert {tuple(r) for r in refused.collect()} == {("iso", "2024-02-01"), ("short", "1/2/24"), ("empty", ""), ("late", "30/2/2024")}
    kept = sorted((r.file_name, r.record_index, r.order_date) for r in order_files.strict_order_file_load(records, refused).collect())
    assert kept == [("good", 0, dt.date(2024, 2, 1)), ("good", 1, None), ("good", 2, dt.date(2024, 2, 29))]


def test_restatement_splits_the_change_by_cause(spark, scratch):
    # Made-up sales: a file adds line 3 and repeats line 1, and product 2 moves to another category.
    line = [(1, 1, 1, "1/1/2024", 2, 5.0), (2, 1, 2, "1/1/2024", 1, 7.0), (4, 1, 9, None, 1, None)]
    lines = spark.createDataFrame([*line, line[0]], LINE_DDL)
    new = spark.createDataFrame([line[0], (3, 1, 2, "1/1/2024", 3, 7.0)], LINE_DDL)
    customers = spark.createDataFrame([_customer(1, "Ann", None, "Bay")], CUSTOMER_DDL)
    products = [spark.createDataFrame([(1, "Pen", "Office", "b", "5", "x"), (2, "Cup", category, "b", "5", "x")], PRODUCT_DDL) for category in ("Kitchen", "Table")]
    result = landing.profit_restatement(TableStore(spark, scratch), lines, new, (customers, products[0]), (customers, products[1]))
    money = {(r.year, r.category): tuple(None if v is None else int(v) for v in tuple(r)[2:]) for r in result.collect()}
    assert money == {(2024, "Office"): (10, 0, 0, 10), (2024, "Kitchen"): (7, 21, -28, None), (2024, "Table"): (None, 0, 28, 28), (None, "Unknown"): (None, 0, 0, None)}
    # Customers and products are joined to the totals once as stored and once as merged.
    assert result._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 4


def test_column_profile_counts_nulls_and_estimates_distinct_values(spark):
    df = spark.range(20_000).select(
        "id", F.when(F.col("id") % 4 > 0, F.col("id") % 7).alias("odd.name"), F.lit(None).cast("date").alias("none"), F.lit("").alias("blank")
    )
    found = {r.column_name: r for r in quality.column_profile(df, "numbers").collect()}
    assert [(r.position, r.data_type, r.row_count, r.null_count) for r in found.values()] == [
        (1, "bigint", 20_000, 0), (2, "bigint", 20_000, 5_000), (3, "date", 20_000, 20_000), (4, "string", 20_000, 0)
    ]
    assert abs(found["id"].approx_distinct - 20_000) < 1_000
    assert [found[name].approx_distinct for name in ("odd.name", "none", "blank")] == [7.0, 0.0, 1.0]


def _loaded(spark, rows):
    lines = [(order, customer, 1, day, quantity, 1.0, f"{file}.json", dt.datetime(2024, month, 5)) for order, customer, day, quantity, file, month in rows]
    return spark.createDataFrame(lines, f"{LINE_DDL}, source_file string, loaded_at timestamp_ntz")


def test_reused_order_ids_have_several_customers_or_dates(spark):
    # Made-up lines: order 1 has two dates, 2 two customers, and 3 only spellings, gaps and quantities that differ.
    rows = [(1, 7, "1/2/2024", 1, "a", 2), (1, 7, "2/2/2024", 1, "b", 2), (1, 7, "2/2/2024", 1, "c", 3), (2, 7, None, 1, "b", 2), (2, 8, None, 1, "a", 2),
            (3, 7, "1/2/2024", 1, "a", 2), (3, None, "01/02/2024", 5, "b", 2), (3, 7, "2024-02-02", 1, "b", 2), (None, 1, "1/1/2024", 1, "a", 1), (None, 2, "1/1/2024", 1, "a", 1)]
    found = sorted(tuple(r) for r in insights.reused_order_ids(_loaded(spark, rows)).collect())
    assert found == [(1, 1, 2, 2, ["a.json", "b.json", "c.json"]), (2, 2, 0, 2, ["a.json", "b.json"])]


def test_profit_as_known_counts_a_line_from_its_first_copy(spark):
    # Made-up lines: of January's orders, 3 units are known at once, 1 more in March; a copy in April changes nothing.
    rows = [(1, 1, "1/1/2024", 3, "a", 1), (2, 1, "31/1/2024", 1, "b", 3), (1, 1, "1/1/2024", 3, "c", 4), (3, 1, None, None, "a", 2)]
    found = sorted((tuple(r) for r in insights.profit_as_known(_loaded(spark, rows)).collect()), key=repr)
    january, march, february = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 2, 1)
    assert found == sorted([(january, january, 1, Decimal("3.00"), 0.75), (january, march, 1, Decimal("4.00"), 1.0), (None, february, 1, None, None)], key=repr)


def test_new_questions_accept_empty_tables(spark):
    lines = cleaning.raw_order_lines(spark.createDataFrame([], LINE_DDL))
    for question in (insights.unusual_quantities, insights.customer_retention, baskets.products_bought_together):
        assert question(lines).collect() == []
    assert lines.columns == list(ORDER_LINE_COLUMNS)
