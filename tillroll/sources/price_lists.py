"""Decoding uploaded CSV price lists.

Splitting a CSV text into records needs a small quote-aware scanner, which
runs in Python on the executors, one file at a time, through ``mapInPandas``
(Arrow batches, no per-row round trips). Everything after that (header
normalization, mapping fields to columns, validation and rejects) is built-in
Spark expressions.

Rules: a leading byte-order mark is ignored; records end at LF or CR LF
outside quotes; fields split on commas; a field starting with a double quote
runs to the closing quote and may hold commas, line breaks and doubled quotes
standing for one quote. The first record is the header. A final empty line
is not a record.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_header
from tillroll.sources.tables import one_file_each, spread_files
from tillroll.schema import PRODUCT_COLUMNS

REQUIRED_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category", "price_per_product")
FIELD_COUNT = "field_count"
BAD_ID = "bad_id"

RECORD_SCHEMA = (
    "file_name string, uploaded_at timestamp_ntz, line_number int, record string, fields array<string>, "
    "raw_header array<string>"
)

_DELIMITER = re.compile(r",|\r\n|\n")

# The decoding functions run in executor Python workers, which may not have
# this package installed; ship this module's code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_csv_records(text: str) -> list[tuple[str, list[str]]]:
    """Split CSV text into (record text, fields) pairs, quotes resolved.

    The scan jumps between delimiters and quotes with ``str.find`` and a
    compiled pattern, so long unquoted stretches are not walked per character.
    """
    if text.startswith("\ufeff"):
        text = text[1:]
    out: list[tuple[str, list[str]]] = []
    n = len(text)
    i = 0
    while i < n:
        start = i
        fields: list[str] = []
        while True:
            if i < n and text[i] == '"':
                parts = []
                j = i + 1
                while True:
                    k = text.find('"', j)
                    if k < 0:
                        parts.append(text[j:])
                        j = n
                        break
                    if k + 1 < n and text[k + 1] == '"':
                        parts.append(text[j : k + 1])
                        j = k + 2
                        continue
                    parts.append(text[j:k])
                    j = k + 1
                    break
                match = _DELIMITER.search(text, j)
                stop = match.start() if match else n
                fields.append("".join(parts) + text[j:stop])
            else:
                match = _DELIMITER.search(text, i)
                stop = match.start() if match else n
                fields.append(text[i:stop])
            i = stop
            if match is None:
                end = n
                i = n
                break
            if match.group() == ",":
                i += 1
                continue
            end = i
            i += len(match.group())
            break
        out.append((text[start:end], fields))
    return out


def _records_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of each file, each carrying the file's header fields (no join needed later)."""
    for batch in one_file_each(batches):
        names, times, lines, texts, fields, headers = [], [], [], [], [], []
        for file_name, uploaded_at, body in zip(batch["file_name"], batch["uploaded_at"], batch["body"]):
            records = split_csv_records(body or "")
            header = records[0][1] if records else []
            for number, (text, parts) in enumerate(records, start=1):
                names.append(file_name)
                times.append(uploaded_at)
                lines.append(number)
                texts.append(text)
                fields.append(parts)
                headers.append(header)
        if not names:
            continue
        yield pd.DataFrame(
            {"file_name": names, "uploaded_at": pd.Series(times, dtype="datetime64[us]"), "line_number": lines, "record": texts, "fields": fields, "raw_header": headers}
        )


def all_csv_records(files: DataFrame) -> DataFrame:
    """Every record of every file, header included (line_number 1).

    Columns: file_name, line_number, record, fields, raw_header (the file's
    header fields as written) and header (normalized). A file with an empty
    body gives no rows.
    """
    records = spread_files(files.select("file_name", "uploaded_at", "body")).mapInPandas(_records_of_files, RECORD_SCHEMA)
    return records.withColumn("header", F.transform("raw_header", lambda h: normalize_header(h)))


def _column(name: str):
    position = F.array_position(F.col("header"), F.lit(name))
    return F.when(position > 0, F.nullif(F.try_element_at(F.col("fields"), position.cast("int")), F.lit("")))


def classified(records: DataFrame) -> DataFrame:
    """Records after the header as product rows, with the `reason` why one cannot be (else NULL).

    `records` are those of :func:`all_csv_records`; a saved table of them can serve rows, rejects and audit.
    """
    records = records.where("line_number > 1")
    id_text = _column("product_id")
    field_count_ok = F.size("fields") == F.size("header")
    id_ok = id_text.rlike(r"^[+-]?[0-9]+$") & id_text.try_cast("bigint").isNotNull()
    reason = F.when(~field_count_ok, F.lit(FIELD_COUNT)).when(~F.coalesce(id_ok, F.lit(False)), F.lit(BAD_ID))
    return records.select(
        "file_name",
        "uploaded_at",
        "line_number",
        "record",
        "header",
        reason.alias("reason"),
        *[(_column(c).try_cast("bigint") if c == "product_id" else _column(c)).alias(c) for c in PRODUCT_COLUMNS],
    )


def product_rows(rows: DataFrame) -> DataFrame:
    """The good rows of :func:`classified` with their file's upload time and normalized header."""
    return rows.where("reason IS NULL").select("file_name", "uploaded_at", "line_number", "header", *PRODUCT_COLUMNS)


def rejected_records(rows: DataFrame) -> DataFrame:
    """The other rows of :func:`classified`: file_name, line_number, reason, record."""
    return rows.where("reason IS NOT NULL").select("file_name", "line_number", "reason", "record")


def price_list_rows(files: DataFrame) -> DataFrame:
    """Product rows of every price list; see :func:`product_rows`."""
    return product_rows(classified(all_csv_records(files)))


def product_csv_load(files: DataFrame) -> DataFrame:
    """Product rows of every price list: records with the header's field count and an integer id.

    Columns: file_name, line_number, product_id, product_name, category,
    sub_category, price_per_product, state. Empty fields are NULL; columns
    absent from the header are NULL; 'NA' stays text.
    """
    return price_list_rows(files).select("file_name", "line_number", *PRODUCT_COLUMNS)


def product_csv_rejects(files: DataFrame) -> DataFrame:
    """Records that cannot become product rows; see :func:`rejected_records`."""
    return rejected_records(classified(all_csv_records(files)))


def price_list_audit(files: DataFrame, records: DataFrame) -> DataFrame:
    """Quality report per price-list file, from the files' records as :func:`all_csv_records` gives them.

    Columns: file_name, missing_columns (required names absent from the
    header), total_rows (loaded rows), rejected_rows, unique_ids,
    null_columns (required columns with a NULL in a loaded row; all five when
    one is missing) and duplicate_ids (ids on two or more loaded rows, sorted
    as text).
    """
    loaded = F.col("reason").isNull()
    per_id = classified(records).groupBy("file_name", "product_id").agg(
        F.count_if(loaded).alias("_loaded"),
        F.count_if(~loaded).alias("_rejected"),
        *[F.max(F.when(loaded, F.col(c).isNull())).alias(f"_null_{c}") for c in REQUIRED_PRODUCT_COLUMNS],
    )
    per_file = per_id.groupBy("file_name").agg(
        F.sum("_loaded").alias("total_rows"),
        F.sum("_rejected").alias("rejected_rows"),
        F.count(F.when((F.col("_loaded") > 0) & F.col("product_id").isNotNull(), True)).alias("unique_ids"),
        *[F.max(f"_null_{c}").alias(f"_null_{c}") for c in REQUIRED_PRODUCT_COLUMNS],
        F.sort_array(F.collect_list(F.when(F.col("_loaded") > 1, F.col("product_id").cast("string")))).alias("duplicate_ids"),
    )
    headers = records.where(F.col("line_number") == 1).select("file_name", "header")
    required = F.array(*[F.lit(c) for c in REQUIRED_PRODUCT_COLUMNS])
    header = F.coalesce("header", F.array().cast("array<string>"))
    missing = F.filter(required, lambda c: ~F.array_contains(header, c))
    nulls = F.filter(F.array(*[F.when(F.col(f"_null_{c}"), F.lit(c)) for c in REQUIRED_PRODUCT_COLUMNS]), lambda c: c.isNotNull())
    empty = F.array().cast("array<string>")
    return (
        files.select("file_name")
        .join(headers, "file_name", "left")
        .join(per_file, "file_name", "left")
        .select(
            "file_name",
            missing.alias("missing_columns"),
            F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
            F.coalesce("unique_ids", F.lit(0)).cast("bigint").alias("unique_ids"),
            F.when(F.size(missing) > 0, required).otherwise(F.coalesce(nulls, empty)).alias("null_columns"),
            F.coalesce("duplicate_ids", empty).alias("duplicate_ids"),
        )
    )


def price_list_headers(files: DataFrame) -> DataFrame:
    """Header fields (as written, byte-order mark removed) of each price list."""
    headers = all_csv_records(files).where(F.col("line_number") == 1)
    return headers.select("file_name", F.explode("raw_header").alias("header")).distinct()
