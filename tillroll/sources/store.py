"""The table store: where jobs save the layers they build.

A table is a folder under one root that holds numbered versions, each a Parquet
folder of its own. A write adds a version and never touches earlier ones, so
results that still read an earlier version stay valid, and a stop in the middle
of a write loses nothing. The root comes from the caller, or else from the
cluster's shared ``spark.checkpoint.dir``, so every executor and every restart
of the job sees the same files.

* :meth:`TableStore.replace` makes the new version the table's whole content.
  Readers take the newest complete version. A table whose name has a dot, such
  as ``sales.raw_orders``, is also a table of Spark's catalog, which points to
  that version.
* :meth:`TableStore.commit_version` with :meth:`TableStore.read_all_versions`
  makes an append-only table, whose content is the union of its versions.

Earlier versions are never deleted here, since another session may read them.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "version="


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder jobs write to.

    An explicit ``root`` wins; otherwise ``spark.checkpoint.dir`` from the
    session's configuration, then the checkpoint folder set on the running
    context. When none is set, a session that runs on this machine alone gets a
    temporary folder as its checkpoint folder; on a cluster, where executors
    could not see such a folder, this raises.
    """
    if root:
        return root.rstrip("/")
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError(
        "No shared folder for job output: pass a root, or set spark.checkpoint.dir "
        "to a folder every executor can reach."
    )


def _in_catalog(name: str) -> bool:
    return "." in name


class TableStore:
    """Tables of Parquet versions under one root folder, addressed by table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- whole tables -----------------------------------------------------
    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Save ``df`` as the whole content of table ``name`` and return the saved table."""
        saved = self.commit_version(df, name)
        if not _in_catalog(name):
            return saved
        self._point_catalog_table(name, self.version_path(name, self.latest_version(name)), saved.schema)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """The newest content of table ``name``."""
        if _in_catalog(name):
            return self.spark.read.table(name)
        latest = self.read_latest(name)
        if latest is None:
            raise ValueError(f"No table {name} under {self.root}")
        return latest

    def exists(self, name: str) -> bool:
        if _in_catalog(name):
            return self.spark.catalog.tableExists(name)
        return self.latest_version(name) is not None

    def _point_catalog_table(self, name: str, path: str, schema: StructType) -> None:
        """Let the catalog's table ``name`` read the files under ``path``."""
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType == "MANAGED":
                raise ValueError(f"{name} is a managed table, whose files would be lost: rename or drop it first")
            if self.spark.read.table(name).schema == schema:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            # The table is external, so only its entry in the catalog goes.
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)

    # -- versions ---------------------------------------------------------
    def versions(self, name: str) -> list[int]:
        """Complete versions of ``name``, oldest first."""
        done = []
        for child in self._list_dirs(self.path(name)):
            leaf = child.rstrip("/").rsplit("/", 1)[-1]
            if leaf.startswith(VERSION_PREFIX) and self._fs_exists(child + "/_SUCCESS"):
                done.append(int(leaf[len(VERSION_PREFIX):]))
        return sorted(done)

    def latest_version(self, name: str) -> int | None:
        found = self.versions(name)
        return found[-1] if found else None

    def version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/{VERSION_PREFIX}{version:09d}"

    def read_latest(self, name: str) -> DataFrame | None:
        latest = self.latest_version(name)
        if latest is None:
            return None
        return self.spark.read.parquet(self.version_path(name, latest))

    def read_all_versions(self, name: str, schema) -> DataFrame:
        """Union of every complete version of ``name`` (an append-only table).

        ``schema`` is required because a version may hold no rows and so no
        data file to infer it from. Gives an empty DataFrame when none exists.
        """
        paths = [self.version_path(name, v) for v in self.versions(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit_version(self, df: DataFrame, name: str, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it as saved.

        A version folder counts only once Spark has written its ``_SUCCESS``
        marker, so a write cut short is ignored by readers and simply
        overwritten by the next attempt. An explicit ``version`` is written over.
        """
        if version is None:
            latest = self.latest_version(name)
            version = 0 if latest is None else latest + 1
        target = self.version_path(name, version)
        df.write.mode("overwrite").parquet(target, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(target)

    # -- file system ------------------------------------------------------
    def _hadoop_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _fs_exists(self, path: str) -> bool:
        fs, hpath = self._hadoop_path(path)
        return bool(fs.exists(hpath))

    def _list_dirs(self, path: str) -> list[str]:
        fs, hpath = self._hadoop_path(path)
        if not fs.exists(hpath):
            return []
        return [str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory()]
