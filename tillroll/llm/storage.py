"""Intermediate tables of jobs that run in several steps.

Each is written as Parquet to the shared folder and read again. That cuts the lineage, so a
lost executor costs at most the current step, and Spark can delete the step's shuffle files.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.store import work_root

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of the shared work folder; return it as stored."""
    return Steps(df.sparkSession).save(df, name)


class Steps:
    """The step tables of one job, which are deleted as soon as nothing reads them.

    Saving a table under the name of an earlier one deletes that one, as the next round's table replaces the last.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as step `name`; return it as stored."""
        path = f"{work_root(self.spark)}/steps/{name}-{uuid4().hex}"
        before = self.spark.conf.get(DROP_SHUFFLES, "false")
        self.spark.conf.set(DROP_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(DROP_SHUFFLES, before)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete the steps of these names that this object has saved."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if path := self.paths.pop(name, None):
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def drop_all(self) -> None:
        """Delete every step that is left."""
        self.drop(*self.paths)
