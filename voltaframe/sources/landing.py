"""Landed tables with a whole-table replace that readers see atomically.

A table is a folder of numbered versions.  A replace writes the new rows as the
next version, which counts only once its write has succeeded, so a reader sees
either the old or the new version, never a partly written one.  The files alone
say which version is current: any process that opens the same root finds it.
A run that stops part-way leaves an uncounted folder behind; rerunning writes
the same rows again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """Versioned Parquet tables under ``root``: one folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folders(self, path: str) -> list[str]:
        """Names inside a folder of any file system that Spark reaches; none if it does not exist."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []

    def _current(self, name: str) -> list[str]:
        """The newest complete version of a table, and what was appended to it since."""
        done = [v for v in self.folders(f"{self.root}/{name}")
                if v.startswith("v-") and "_SUCCESS" in self.folders(f"{self.root}/{name}/{v}")]
        whole = [v for v in done if v.endswith("-whole")]
        return [v for v in done if v >= whole[-1] and (v == whole[-1] or not v.endswith("-whole"))] if whole else []

    def _next(self, name: str, kind: str) -> str:
        used = [int(v.split("-")[1]) for v in self.folders(f"{self.root}/{name}") if v.startswith("v-")]
        return f"{self.root}/{name}/v-{max(used, default=0) + 1:010d}-{uuid.uuid4().hex}-{kind}"

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of table ``name``, which readers then see."""
        df.write.mode("errorifexists").parquet(self._next(name, "whole"), partitionBy=partition_by)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` as new files; rows already there are neither read nor written."""
        if not self.exists(name):
            return self.replace(name, df)
        df.write.mode("errorifexists").parquet(self._next(name, "more"))
        return self.read(name)

    def folder(self, name: str) -> str:
        """The folder of a table's newest whole version, for readers outside this library such as catalogue views."""
        versions = self._current(name)
        if not versions:
            raise LookupError(f"no landed table {name!r} under {self.root}")
        return f"{self.root}/{name}/{versions[0]}"

    def exists(self, name: str) -> bool:
        return bool(self._current(name))

    def read(self, name: str) -> DataFrame:
        versions = self._current(name)
        if not versions:
            raise LookupError(f"no landed table {name!r} under {self.root}")
        parts = [self.spark.read.parquet(f"{self.root}/{name}/{v}") for v in versions]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
