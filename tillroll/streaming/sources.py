"""Landing tables read as streams.

A landing table is a folder of Parquet files (or one file) whose rows are
arrived files: name, arrival time and body. New Parquet files in the folder
are new arrivals. ``maxFilesPerTrigger`` bounds each micro-batch, so a
backlog is worked off in steady slices instead of one huge batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def _is_file(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isFile())


def landing_stream(spark: SparkSession, location: str, files_per_batch: int = 64) -> DataFrame:
    """Stream the rows of a landing table; the schema is taken from what is there now."""
    schema = spark.read.parquet(location).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, location):
        folder, name = posixpath.split(location.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)
