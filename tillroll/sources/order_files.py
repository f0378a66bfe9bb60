"""Decoding arrived JSON order files, in the tasks that read them.

Each file body should be one JSON array of order-line objects. Its elements are found and typed one by one, so
neither the size of a body nor one odd record affects the other records.

Object keys are normalized ('Order Date' and 'Order_Date' both mean order_date; the first spelling counts, and of a
repeated key its last value). An element is a valid record when it is an object whose order_id, customer_id,
product_id and quantity are JSON integers or null, whose price is a JSON number or null, and whose order_date is a
string or null. Missing keys give NULL and other keys are ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_first_date
from tillroll.functions.text import normalize_header
from tillroll.sources.tables import spread_files

INTEGER_FIELDS = ("order_id", "customer_id", "product_id", "quantity")
ORDER_RECORD_FIELDS = ("order_id", "customer_id", "product_id", "order_date", "quantity", "price")
REQUIRED_ORDER_KEYS = ("order_id", "customer_id", "product_id", "order_date", "quantity")

UNREADABLE_FILE = "unreadable_file"
BAD_RECORD = "bad_record"

FIELD_TYPES = {
    "file_name": pa.string(),
    "arrived_at": pa.timestamp("us"),
    "record_index": pa.int32(),
    **dict.fromkeys(("order_id", "customer_id", "product_id"), pa.int64()),
    "order_date": pa.string(),
    "quantity": pa.int64(),
    "price": pa.float64(),
    "valid": pa.bool_(),
    "record": pa.string(),
    "keys": pa.list_(pa.string()),
}
PARSED_SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, record_index int, order_id bigint, customer_id bigint, product_id bigint, "
    "order_date string, quantity bigint, price double, valid boolean, record string, keys array<string>"
)
ROWS_TOGETHER = 10_000
_SPACE = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _integer(digits: str) -> int | float:
    """The integer, or an infinite number if it has more digits than Python converts."""
    try:
        return int(digits)
    except ValueError:
        return float(digits)


_DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=_integer)


def array_elements(body: str | None) -> list[tuple[int, int]] | None:
    """Start and end of each element of a JSON array; None when the body is anything else."""
    at = _SPACE.match(body or "").end()
    if not body or body[at : at + 1] != "[":
        return None
    found: list[tuple[int, int]] = []
    at = _SPACE.match(body, at + 1).end()
    closed = body[at : at + 1] == "]"
    while not closed:
        try:
            _, end = _DECODER.raw_decode(body, at)
        except (ValueError, RecursionError):
            return None
        found.append((at, end))
        at = _SPACE.match(body, end).end()
        closed = body[at : at + 1] == "]"
        if not closed:
            if body[at : at + 1] != ",":
                return None
            at = _SPACE.match(body, at + 1).end()
    return found if _SPACE.match(body, at + 1).end() == len(body) else None


def _text(value: str) -> str:
    """The string with any half of a surrogate pair replaced, which no UTF-8 text can hold."""
    return value.encode("utf-8", "replace").decode("utf-8")


def _typed(element: object) -> tuple[dict[str, object], list[str] | None]:
    """The record's fields with `valid`, and an object's keys as written."""
    if not isinstance(element, dict):
        return {"valid": False}, None
    values: dict[str, object] = {}
    for key, value in element.items():
        values.setdefault(re.sub(r"[ -]", "_", key.lower()), value)
    fields = {name: values.get(name) for name in ORDER_RECORD_FIELDS}
    whole = all(fields[name] is None or type(fields[name]) is int and -(2**63) <= fields[name] < 2**63 for name in INTEGER_FIELDS)
    try:
        fields["price"] = None if fields["price"] is None else float(fields["price"]) if type(fields["price"]) in (int, float) else False
    except OverflowError:
        fields["price"] = float("inf")
    date = fields["order_date"]
    valid = whole and fields["price"] is not False and (date is None or isinstance(date, str))
    if valid and date is not None:
        fields["order_date"] = _text(date)
    return {**fields, "valid": True} if valid else {"valid": False}, [_text(key) for key in element]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, arrived_at, body in zip(*(batch[name].to_pylist() for name in ("file_name", "arrived_at", "body")), strict=True):
            file = {"file_name": file_name, "arrived_at": arrived_at}
            elements = array_elements(body)
            rows = [{**file, "valid": elements is not None}]
            for index, (start, end) in enumerate(elements or []):
                fields, keys = _typed(_DECODER.raw_decode(body, start)[0])
                rows.append({**file, "record_index": index, **fields, "record": body[start:end], "keys": keys})
                if len(rows) == ROWS_TOGETHER:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)


def _batch(rows: list[dict[str, object]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in rows], kind) for name, kind in FIELD_TYPES.items()], list(FIELD_TYPES))


def parse_order_files(files: DataFrame) -> DataFrame:
    """One row per file and one per element of each readable file.

    A file's row has no record_index, and `valid` says whether its body is a JSON array. An element's row has its
    position, the six record fields (NULL unless it is `valid`), `record` (its text as written) and `keys` (an
    object's keys as written).
    """
    columns = files.select("file_name", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"), "body")
    return spread_files(columns).mapInArrow(_parse, PARSED_SCHEMA)


def order_elements(parsed: DataFrame) -> DataFrame:
    """The rows of elements in what :func:`parse_order_files` gives."""
    return parsed.where("record_index IS NOT NULL")


def rejected(parsed: DataFrame) -> DataFrame:
    """Unreadable files (record_index NULL) and ill-typed records, with the reason.

    Columns: file_name, record_index, reason ('unreadable_file' or 'bad_record'), record (the element's text as
    written; NULL for a file).
    """
    reason = F.when(F.col("record_index").isNull(), UNREADABLE_FILE).otherwise(BAD_RECORD)
    return parsed.where("NOT valid").select("file_name", "record_index", reason.alias("reason"), "record")


def order_json_load(files: DataFrame) -> DataFrame:
    """Valid order records of every readable file.

    Columns: file_name, record_index, order_id, customer_id, product_id,
    order_date (text as written), quantity, price. Duplicates are kept.
    """
    return loaded(parse_order_files(files))


def loaded(parsed: DataFrame) -> DataFrame:
    """The valid records in what :func:`parse_order_files` gives."""
    return order_elements(parsed).where("valid").select("file_name", "record_index", *ORDER_RECORD_FIELDS)


def refused_files(loaded_records: DataFrame) -> DataFrame:
    """The files with a malformed order date among their valid records, with one such text from each."""
    day = F.col("order_date")
    return loaded_records.where(day.isNotNull() & day_first_date(day).isNull()).groupBy("file_name").agg(F.min(day).alias("order_date"))


def strict_order_file_load(loaded_records: DataFrame, refused: DataFrame) -> DataFrame:
    """All records of the files that are not refused, with order_date as a date.

    One malformed date refuses its whole file, so each file loads completely or not at all. A missing date is not
    malformed. Records that :func:`loaded` leaves out play no part.
    """
    kept = loaded_records.join(refused, "file_name", "left_anti")
    return kept.withColumn("order_date", day_first_date(F.col("order_date"), strict=True))


def order_json_rejects(files: DataFrame) -> DataFrame:
    """Unreadable order files and ill-typed records; see :func:`rejected`."""
    return rejected(parse_order_files(files))


def order_file_audit(files: DataFrame) -> DataFrame:
    """Quality report per arrived order file.

    Columns: file_name, readable, missing_columns (required keys no element
    carries; all five when unreadable), total_rows (loaded records),
    rejected_rows (bad records), unique_ids, null_columns (required columns
    NULL in a loaded row) and duplicate_ids (order ids on two or more loaded
    rows, as sorted text). One aggregate per file; no row leaves its file's
    group until the final, per-file result.
    """
    element = F.col("record_index").isNotNull()
    keys = F.transform("keys", lambda key: normalize_header(key))
    good = element & F.col("valid")
    per_order = parse_order_files(files).groupBy("file_name", "order_id").agg(
        F.max(~element & F.col("valid")).alias("readable"),
        F.count_if(good).alias("_loaded"),
        F.count_if(element & ~F.col("valid")).alias("_rejected"),
        *[F.max(F.array_contains(keys, name)).alias(f"_seen_{name}") for name in REQUIRED_ORDER_KEYS],
        *[F.max(good & F.col(name).isNull()).alias(f"_null_{name}") for name in REQUIRED_ORDER_KEYS],
    )
    known = F.col("order_id").isNotNull()

    def named(flag: str, wanted: bool) -> Column:
        each = [F.when(F.coalesce(F.max(flag + name), F.lit(False)) == wanted, F.lit(name)) for name in REQUIRED_ORDER_KEYS]
        return F.array_compact(F.array(*each))

    return per_order.groupBy("file_name").agg(
        F.max("readable").alias("readable"),
        named("_seen_", False).alias("missing_columns"),
        F.sum("_loaded").alias("total_rows"),
        F.sum("_rejected").alias("rejected_rows"),
        F.count_if((F.col("_loaded") > 0) & known).alias("unique_ids"),
        named("_null_", True).alias("null_columns"),
        F.sort_array(F.collect_list(F.when((F.col("_loaded") > 1) & known, F.col("order_id").cast("string")))).alias("duplicate_ids"),
    )


def order_file_headers(files: DataFrame) -> DataFrame:
    """Distinct keys (as written) of the object elements of each readable file."""
    elements = order_elements(parse_order_files(files)).where(F.col("keys").isNotNull())
    return elements.select("file_name", F.explode("keys").alias("header")).distinct()
