"""Data-quality audit of the sales sources, as Spark aggregates.

Every figure comes from one pass over the source: rows are first grouped by
key (partial aggregation on the map side, so a key holding a third of the rows
costs no more than any other), and a second, global aggregate turns the
per-key rows into the report. Nothing is collected to the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import SALES_SOURCES, SourceRules, normalize_columns
from tillroll.sources.tables import read_source_optional

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_exists", T.BooleanType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("total_rows", T.LongType()),
        T.StructField("unique_ids", T.LongType()),
        T.StructField("missing_values", T.MapType(T.StringType(), T.LongType())),
        T.StructField("null_columns", T.ArrayType(T.StringType())),
        T.StructField("ids_with_missing_values", T.ArrayType(T.StringType())),
        T.StructField("duplicate_ids", T.ArrayType(T.StringType())),
    ]
)


@dataclass(frozen=True)
class AuditInput:
    """One source to audit: its rules and its rows (``None`` when it could not be read)."""

    rules: SourceRules
    df: DataFrame | None

    @property
    def exists(self) -> bool:
        return self.df is not None


def load_audit_inputs(spark: SparkSession, locations: dict[str, str]) -> list[AuditInput]:
    """Open the three sales sources by location, noting any that are missing."""
    inputs = []
    for rules in SALES_SOURCES:
        df, _ = read_source_optional(spark, locations[rules.name])
        inputs.append(AuditInput(rules, None if df is None else normalize_columns(df)))
    return inputs


def _string_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def missing_columns(df: DataFrame | None, required: Sequence[str]) -> list[str]:
    """Required columns absent from ``df``, in the order they are required."""
    if df is None:
        return list(required)
    present = set(df.columns)
    return [c for c in required if c not in present]


def _key_texts(wanted: Column) -> Column:
    """All wanted keys as sorted text. One task gathers them, so they become text, which is larger, only there."""
    return F.sort_array(F.collect_list(F.when(wanted, F.col("_key"))).cast("array<string>"))


def _per_key(df: DataFrame, rules: SourceRules) -> DataFrame:
    """Group by key: row count, NULL count per required column, any NULL at all."""
    null_flags = {c: F.col(c).isNull() for c in rules.required}
    any_null = reduce(lambda a, b: a | b, null_flags.values())
    return df.groupBy(F.col(rules.key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(any_null).alias("_has_null"),
        *[F.count_if(flag).alias(f"_null_{c}") for c, flag in null_flags.items()],
    )


def _report_row(spark: SparkSession, audit: AuditInput) -> DataFrame:
    rules = audit.rules
    absent = missing_columns(audit.df, rules.required)
    checked = audit.df is not None and not absent

    if audit.df is None:
        row = [(rules.name, False, absent, 0, 0, {c: None for c in rules.required}, list(rules.required), [], [])]
        return spark.createDataFrame(row, REPORT_SCHEMA)

    df = audit.df
    if rules.key not in df.columns:
        # Without a key there are no key figures: count rows only.
        out = df.agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(rules.name).alias("source"),
            F.lit(True).alias("file_exists"),
            _string_array(absent).alias("missing_columns"),
            F.col("total_rows"),
            F.lit(0).cast("bigint").alias("unique_ids"),
            F.map_from_arrays(_string_array(rules.required), F.array(*[F.lit(None).cast("bigint")] * len(rules.required))).alias("missing_values"),
            _string_array(rules.required).alias("null_columns"),
            _string_array([]).alias("ids_with_missing_values"),
            _string_array([]).alias("duplicate_ids"),
        )
        return out

    if not checked:
        # Some required column is missing: NULL checks are skipped, key figures still run.
        nulls_df = df.select(F.col(rules.key).alias("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"))
        return nulls_df.agg(
            F.sum("_rows").alias("total_rows"),
            F.count("_key").alias("unique_ids"),
            _key_texts(F.col("_rows") > 1).alias("duplicate_ids"),
        ).select(
            F.lit(rules.name).alias("source"),
            F.lit(True).alias("file_exists"),
            _string_array(absent).alias("missing_columns"),
            F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
            F.col("unique_ids").cast("bigint"),
            F.map_from_arrays(_string_array(rules.required), F.array(*[F.lit(None).cast("bigint")] * len(rules.required))).alias("missing_values"),
            _string_array(rules.required).alias("null_columns"),
            _string_array([]).alias("ids_with_missing_values"),
            F.col("duplicate_ids"),
        )

    per_key = _per_key(df, rules)
    totals = per_key.agg(
        F.sum("_rows").alias("total_rows"),
        F.count("_key").alias("unique_ids"),
        *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in rules.required],
        _key_texts(F.col("_has_null")).alias("ids_with_missing_values"),
        _key_texts(F.col("_rows") > 1).alias("duplicate_ids"),
    )
    null_counts = [F.coalesce(F.col(f"_null_{c}"), F.lit(0)).cast("bigint") for c in rules.required]
    null_columns = F.filter(
        F.array(*[F.when(n > 0, F.lit(c)) for c, n in zip(rules.required, null_counts)]), lambda x: x.isNotNull()
    )
    return totals.select(
        F.lit(rules.name).alias("source"),
        F.lit(True).alias("file_exists"),
        _string_array([]).alias("missing_columns"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("unique_ids").cast("bigint"),
        F.map_from_arrays(_string_array(rules.required), F.array(*null_counts)).alias("missing_values"),
        null_columns.cast("array<string>").alias("null_columns"),
        F.col("ids_with_missing_values"),
        F.col("duplicate_ids"),
    )


def quality_report(spark: SparkSession, inputs: Sequence[AuditInput]) -> DataFrame:
    """One report row per source.

    Columns: source, file_exists, missing_columns, total_rows, unique_ids,
    missing_values (column to NULL count), null_columns,
    ids_with_missing_values and duplicate_ids (keys as decimal text, sorted).
    A missing source or a missing required column skips the NULL checks:
    every required column is then listed in null_columns and every count is
    NULL, meaning "not checked". Empty text is not NULL.

    The id arrays hold every qualifying key; for sources whose repeated keys
    would not fit in one row, use :func:`duplicate_keys` and
    :func:`keys_with_nulls`, which return them as distributed rows.
    """
    rows = [_report_row(spark, audit) for audit in inputs]
    return reduce(DataFrame.unionByName, rows)


def warn_null_columns(report: DataFrame) -> list[tuple[str, list[str]]]:
    """Warn once per source that has NULLs in required columns; returns what was warned.

    Only the source name and its short list of column names reach the driver.
    """
    found = []
    for row in report.select("source", "file_exists", "missing_columns", "null_columns").collect():
        if row.file_exists and not row.missing_columns and row.null_columns:
            warnings.warn(f"{row.source}: NULL values found in columns {list(row.null_columns)}", stacklevel=2)
            found.append((row.source, list(row.null_columns)))
    return found


# -- distributed companions of the report ---------------------------------


def null_counts(inputs: Sequence[AuditInput]) -> DataFrame:
    """NULL count of every required column, one row per source and column.

    Columns: source, column_name, position (from 1), null_count.
    """
    parts = []
    for audit in inputs:
        rules, df = audit.rules, audit.df
        if df is None:
            continue
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in rules.required])
        pairs = ", ".join(f"'{c}', {i + 1}, `{c}`" for i, c in enumerate(rules.required))
        parts.append(
            counts.selectExpr(f"stack({len(rules.required)}, {pairs}) as (column_name, position, null_count)").select(
                F.lit(rules.name).alias("source"),
                "column_name",
                F.col("position").cast("int"),
                F.col("null_count").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(inputs: Sequence[AuditInput]) -> DataFrame:
    """Every non-NULL key found on two or more rows, with its row count.

    Columns: source, key_value, rows. Nothing is capped.
    """
    parts = []
    for audit in inputs:
        rules, df = audit.rules, audit.df
        if df is None:
            continue
        parts.append(
            df.where(F.col(rules.key).isNotNull())
            .groupBy(F.col(rules.key).cast("bigint").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(rules.name).alias("source"), "key_value", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def keys_with_nulls(inputs: Sequence[AuditInput]) -> DataFrame:
    """Every non-NULL key with a row holding a NULL in a required column.

    Columns: source, key_value, bad_rows (that key's rows with such a NULL).
    """
    parts = []
    for audit in inputs:
        rules, df = audit.rules, audit.df
        if df is None:
            continue
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rules.required])
        parts.append(
            df.where(F.col(rules.key).isNotNull() & any_null)
            .groupBy(F.col(rules.key).cast("bigint").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("bad_rows"))
            .select(F.lit(rules.name).alias("source"), "key_value", "bad_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_counts(inputs: Sequence[AuditInput]) -> DataFrame:
    """Per source: total rows, distinct rows and exact repeats, before any dedup.

    Rows compare on all of the source's business columns, NULL equal to NULL.
    The count runs as one group-by on those columns, pre-aggregated on the map
    side, so heavily repeated rows collapse before the shuffle.
    """
    parts = []
    for audit in inputs:
        rules, df = audit.rules, audit.df
        if df is None:
            continue
        cols = [c for c in rules.columns if c in df.columns]
        parts.append(
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            )
            .select(
                F.lit(rules.name).alias("source"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def approx_quality_report(inputs: Sequence[AuditInput], relative_error: float = 0.01) -> DataFrame:
    """Quick per-source figures with an estimated distinct-key count.

    Columns: source, total_rows, missing_values (exact NULL counts) and
    approx_unique_ids, a HyperLogLog++ estimate. With the default relative
    standard deviation of 1% the estimate lies within 5% of the exact count
    with overwhelming probability. Runs as a single aggregate per source with
    no shuffle of rows.
    """
    parts = []
    for audit in inputs:
        rules, df = audit.rules, audit.df
        if df is None:
            continue
        required = [c for c in rules.required if c in df.columns]
        agg = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.approx_count_distinct(rules.key, rsd=relative_error).alias("_approx"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required],
        )
        parts.append(
            agg.select(
                F.lit(rules.name).alias("source"),
                F.col("total_rows").cast("bigint"),
                F.map_from_arrays(
                    _string_array(required), F.array(*[F.col(f"_null_{c}").cast("bigint") for c in required])
                ).alias("missing_values"),
                F.col("_approx").cast("double").alias("approx_unique_ids"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Each sketch has 2 to the power of this many counters, one byte each.
SKETCH_SIZE = 14


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of every column of a table, found in one pass.

    One row per column, in table order. The estimate leaves out NULL and has a standard error of about 0.7%. Each
    column's sketch has a fixed size, so memory doesn't grow with the table.
    """
    measures = [F.count("*").alias("row_count")]
    for place, name in enumerate(df.columns):
        column = F.col(f"`{name}`")
        # Sketches leave out empty text, so they take hashes.
        sketch = F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_SIZE)
        measures += [F.count(column).alias(f"known_{place}"), F.hll_sketch_estimate(sketch).alias(f"distinct_{place}")]
    columns = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(place + 1).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("row_count"),
            (F.col("row_count") - F.col(f"known_{place}")).alias("null_count"),
            F.col(f"distinct_{place}").cast("double").alias("approx_distinct"),
        )
        for place, field in enumerate(df.schema)
    ]
    return df.agg(*measures).select(F.inline(F.array(*columns)))
