"""Streaming jobs over arriving landing files.

Every job writes through ``foreachBatch`` into a folder named by the
micro-batch id, overwriting it. Spark replays an unfinished micro-batch with
the same id after a restart, so a replay overwrites its own partial output:
each arrival is emitted exactly once, however often the job stops. Progress
(which files were read) lives in the query's checkpoint folder, which must be
on storage shared by the cluster.

Jobs run with ``trigger(availableNow=True)`` here: they process everything
that has arrived, then stop; scheduling them again picks up new arrivals. The
same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import day_first_date
from tillroll.functions.money import order_price
from tillroll.operators import cleaning, enrich, merge
from tillroll.schema import CUSTOMER_COLUMNS, ORDER_LINE_COLUMNS, PRODUCT_COLUMNS
from tillroll.sources import order_files as orders_json
from tillroll.sources import price_lists, workbooks
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_in_stored_order
from tillroll.streaming.sources import landing_stream

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)


def _batch_path(store: TableStore, name: str, batch_id: int) -> str:
    return store.version_path(name, batch_id)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def order_files_stream(spark: SparkSession, order_files: str, store: TableStore) -> DataFrame:
    """Ingest arriving order files; returns every typed record emitted so far.

    Records go to ``order_records`` and unreadable files and bad records to
    ``order_rejects``, one folder per micro-batch.
    """
    stream = landing_stream(spark, order_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = orders_json.parse_order_files(batch).persist()
        try:
            orders_json.loaded(parsed).write.mode("overwrite").parquet(
                _batch_path(store, "order_records", batch_id)
            )
            orders_json.rejected(parsed).write.mode("overwrite").parquet(_batch_path(store, "order_rejects", batch_id))
        finally:
            parsed.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch), store.path("_checkpoints/order_files_stream"))
    return store.read_all_versions("order_records", RECORD_SCHEMA)


def order_stream_profit_by_year(spark: SparkSession, order_files: str, store: TableStore) -> DataFrame:
    """Running profit and line count per order year over the arriving order files.

    Re-sent records count once: a streaming ``dropDuplicates`` on the six
    business values keeps the seen tuples in the state store, and the
    per-year totals are a streaming aggregate after it. No watermark is
    used, because a record may arrive any time after its order date and must
    still count. Each micro-batch writes the complete (small) per-year table
    as a new version; readers take the newest.
    """
    stream = landing_stream(spark, order_files)
    records = orders_json.order_elements(orders_json.parse_order_files(stream)).where("valid")
    distinct = records.select(*ORDER_LINE_COLUMNS).dropDuplicates(list(ORDER_LINE_COLUMNS))
    totals = distinct.groupBy(F.year(day_first_date(F.col("order_date"))).alias("year")).agg(
        F.sum(order_price(F.col("price")) * F.col("quantity")).cast("decimal(38,2)").alias("total_profit"),
        F.count(F.lit(1)).alias("lines"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(store, "profit_by_year", batch_id))

    _run(totals.writeStream.outputMode("complete").foreachBatch(write_batch), store.path("_checkpoints/order_stream_profit_by_year"))
    schema = "year int, total_profit decimal(38,2), lines bigint"
    latest = store.read_latest("profit_by_year")
    return latest if latest is not None else spark.createDataFrame([], schema)


def stream_enriched_orders(
    spark: SparkSession, order_files: str, customers: DataFrame, products: DataFrame, store: TableStore
) -> DataFrame:
    """Enrich each arriving order record as the enriched orders table does.

    The customer and product tables are static sides of stream-static left
    joins, taken through the raw layer; a repeated dimension key repeats the
    record, exactly as in the batch table.
    """
    stream = landing_stream(spark, order_files)
    records = orders_json.order_elements(orders_json.parse_order_files(stream)).where("valid")
    enriched = enrich.enrich_order_lines(
        records.select(*RECORD_SCHEMA.fieldNames()),
        cleaning.raw_customers(customers),
        cleaning.raw_products(products),
        keep=("file_name", "record_index"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(store, "enriched_records", batch_id))

    _run(enriched.writeStream.foreachBatch(write_batch), store.path("_checkpoints/stream_enriched_orders"))
    schema = (
        "file_name string, record_index int, order_id bigint, order_date date, quantity bigint, price decimal(18,2), "
        "customer_name string, country string, category string, sub_category string, profit decimal(38,2)"
    )
    return store.read_all_versions("enriched_records", _ddl(spark, schema))


def _ddl(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


def _fold_winners(spark: SparkSession, store: TableStore, batch_winners: DataFrame, batch_id: int, key: str, table: str) -> None:
    """Fold a micro-batch's winners into the saved winners of ``table``.

    Winners are saved per micro-batch id: version ``n`` holds the winners
    over batches ``0..n``. A replayed batch overwrites its own version, so
    a restart never folds a batch twice; a later batch always starts from the
    newest complete version below its own id.
    """
    name = f"{table}_winners"
    earlier = [v for v in store.versions(name) if v < batch_id]
    previous = spark.read.schema(batch_winners.schema).parquet(store.version_path(name, earlier[-1])) if earlier else None
    store.commit_version(merge.fold_winners(previous, batch_winners, key), name, version=batch_id)


def _merged(spark: SparkSession, store: TableStore, stored: str, key: str, columns: tuple[str, ...], table: str) -> DataFrame:
    """The stored rows with the saved winners of ``table`` merged in.

    The merged table is built once per run that brought new winners, and has the version number of its winners.
    """
    newest = store.latest_version(f"{table}_winners")
    if newest is None:
        return spark.read.parquet(stored)
    if store.latest_version(table) != newest:
        merged = merge.apply_winners(read_in_stored_order(spark, stored), store.read_latest(f"{table}_winners"), key, columns)
        store.commit_version(merged, table, version=newest)
    return store.read_latest(table)


def workbook_stream_upsert(spark: SparkSession, customers: str, customer_workbooks: str, store: TableStore) -> DataFrame:
    """Keep the customer table current as workbooks arrive.

    Each micro-batch decodes its workbooks once, records unreadable ones and
    folds the winning row per customer id into the saved winners (a table with
    one row per updated id, so its size is bounded by the customer table, not by
    the rows landed). When no more files wait, the customer table is rebuilt
    from the stored customers and those winners as a new version. The result depends only on which
    workbooks have arrived, not on micro-batch boundaries or restarts.
    """
    stream = landing_stream(spark, customer_workbooks)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        grid = workbooks.workbook_grid(batch).persist()
        try:
            store.commit_version(workbooks.grid_rejects(grid), "workbook_rejects", version=batch_id)
            _fold_winners(spark, store, merge.customer_winners(workbooks.grid_rows(grid)), batch_id, "customer_id", "customers")
        finally:
            grid.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch), store.path("_checkpoints/workbook_stream_upsert"))
    return _merged(spark, store, customers, "customer_id", CUSTOMER_COLUMNS, "customers")


def price_list_stream_upsert(spark: SparkSession, products: str, product_files: str, store: TableStore) -> DataFrame:
    """Keep the product catalog current as price lists arrive (see :func:`workbook_stream_upsert`).

    Malformed records of each micro-batch go to ``price_list_rejects``.
    """
    stream = landing_stream(spark, product_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = price_lists.classified(price_lists.all_csv_records(batch)).persist()
        try:
            store.commit_version(price_lists.rejected_records(rows), "price_list_rejects", version=batch_id)
            _fold_winners(spark, store, merge.product_winners(price_lists.product_rows(rows)), batch_id, "product_id", "products")
        finally:
            rows.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch), store.path("_checkpoints/price_list_stream_upsert"))
    return _merged(spark, store, products, "product_id", PRODUCT_COLUMNS, "products")
