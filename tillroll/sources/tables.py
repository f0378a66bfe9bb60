"""Reading source tables.

A source is named either by a storage path (read as Parquet, so filters and
column pruning reach the scan) or by a catalog table name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_path(location: str) -> bool:
    return "/" in location or ":" in location or location.endswith(".parquet")


def read_source(spark: SparkSession, location: str) -> DataFrame:
    """Read a source by path (Parquet) or by catalog table name."""
    if _is_path(location):
        return spark.read.parquet(location)
    return spark.read.table(location)


def read_source_optional(spark: SparkSession, location: str) -> tuple[DataFrame | None, bool]:
    """Read a source, reporting a missing one instead of failing.

    Returns ``(df, True)`` when it exists and ``(None, False)`` when the path
    or table does not exist. Other errors (a corrupt file, no permission)
    still raise, because hiding them would make an audit lie.
    """
    try:
        df = read_source(spark, location)
        # Resolve the schema now so a missing location surfaces here.
        df.schema
        return df, True
    except AnalysisException as err:
        condition = err.getCondition() or ""
        if condition.startswith(("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")):
            return None, False
        raise


def read_in_stored_order(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet source with its stored position as two extra columns.

    ``_file`` and ``_row`` give each row's file and index within that file, so
    "the first row in stored order" is the minimum of ``(_file, _row)``. This
    needs no single-task scan and no sort of the whole table.
    """
    df = read_source(spark, location)
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def rows_state(df: DataFrame) -> str:
    """A hash of all rows of `df` in any order, found in one scan without a shuffle."""
    state = df.agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("sum")).first()
    return hashlib.sha1(f"{state.rows},{state.sum}".encode()).hexdigest()[:16]


def spread_files(files: DataFrame) -> DataFrame:
    """Deal landing files out by name before they are decoded.

    A table of files can lie in one block that a single task would read and decode. The number of partitions is
    given, so adaptive execution doesn't merge them again because the files are small before decoding.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_name")


def one_file_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each batch one by one, so that a decoder holds one file's rows at a time."""
    for batch in batches:
        for place in range(len(batch)):
            yield batch.iloc[place : place + 1]
