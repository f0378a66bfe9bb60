"""Reading the sales files themselves from storage: Excel, CSV and JSON.

These are the entry points for data that arrives as files in a folder (or a
glob) rather than as landing tables. Each returns a DataFrame read by
Spark's own readers where one exists; Excel workbooks go through the
executor-side decoder in :mod:`tillroll.sources.workbooks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources import workbooks


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """CSV files with a header row.

    Quoted fields may hold commas and line breaks, and a doubled quote stands
    for one quote. Without a schema, column types are inferred. Extra
    options go to Spark's CSV reader.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True, **options)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """JSON files, each holding one array of records (pass ``multiLine=False`` for JSON Lines).

    Inference sorts columns by name, so select columns by name afterwards.
    """
    reader = spark.read.options(multiLine=True, **options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_excel(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The first sheet of every ``.xlsx`` workbook under ``path``, with the columns its header row names.

    Workbooks are read as binary files and decoded in the tasks that read them. Columns: file_name, sheet_row and
    the sheets' columns as text, NULL where a workbook lacks one. Without a schema, all workbooks are first read
    for their columns. A schema names the columns to take and their types; text that doesn't fit gives NULL.
    """
    rows = workbooks.workbook_sheet_load(workbook_files(spark, path))
    if schema is None:
        found = rows.select("file_name", F.posexplode(F.map_keys("cells"))).groupBy("col").agg(F.min(F.struct("pos", "file_name")).alias("place"))
        types = {row.col: "string" for row in found.orderBy("place", "col").collect()}
    else:
        types = {field.name: field.dataType for field in schema}
    return rows.select("file_name", "sheet_row", *[F.get(F.array(F.col("cells")[name]), 0).try_cast(kind).alias(name) for name, kind in types.items()])


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """``.xlsx`` files under ``path`` as landing rows: file_name, uploaded_at, content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("content"),
    )


def text_files(spark: SparkSession, path: str, glob: str, time_column: str = "arrived_at") -> DataFrame:
    """Whole text files under ``path`` as landing rows: file_name, ``time_column``, body.

    Use for JSON order files (``glob='*.json'``, time column ``arrived_at``)
    and CSV price lists (``glob='*.csv'``, ``time_column='uploaded_at'``),
    which can then go through the landing decoders. The time is the file's
    modification time.
    """
    files = spark.read.format("text").option("wholetext", True).option("pathGlobFilter", glob).load(path)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias(time_column),
        F.col("value").alias("body"),
    )
