"""Versioned Parquet tables in layers, registered in the Spark catalog.

A table lives at ``<root>/<layer>/<table>/v=<n>/``. Every write goes to a
new version directory; a version counts as published once Spark's job
commit has written its ``_SUCCESS`` marker, and readers always take the
highest published version. Readers therefore see the old or the new table,
never a half-written one, and a job may read a table while writing its
next version (plain Parquet cannot be overwritten while it is read).

Each published table is also registered as an external table
``<layer>_<id of the root>.<table>`` whose location is repointed on every new
version, so views defined over it always show the current content. Each root
has catalog databases of its own; a build elsewhere never touches them.

File-system access goes through Hadoop's ``FileSystem`` so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "staging", "features", "shared")
_VERSION = re.compile(r"^v=(\d+)$")


class Warehouse:
    """Layered, versioned table storage below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths and versions -------------------------------------------------

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def versions(self, layer: str, table: str) -> list[int]:
        """Published versions of a table, oldest first."""
        base = self._Path(self.table_dir(layer, table))
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            name = status.getPath().getName()
            match = _VERSION.match(name)
            if match and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                out.append(int(match.group(1)))
        return sorted(out)

    def current_path(self, layer: str, table: str) -> str | None:
        versions = self.versions(layer, table)
        if not versions:
            return None
        return f"{self.table_dir(layer, table)}/v={versions[-1]}"

    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    def _next_path(self, layer: str, table: str) -> str:
        base = self._Path(self.table_dir(layer, table))
        taken = [-1]
        if self._fs.exists(base):
            for status in self._fs.listStatus(base):
                match = _VERSION.match(status.getPath().getName())
                if match:
                    taken.append(int(match.group(1)))
        return f"{self.table_dir(layer, table)}/v={max(taken) + 1}"

    # -- read and write -----------------------------------------------------

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"{layer}.{table} has no published version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version, publish it and return it read back."""
        path = self._next_path(layer, table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.register(layer, table)
        return self.spark.read.parquet(path)

    # -- catalog --------------------------------------------------------------

    def database(self, layer: str) -> str:
        """The catalog database that holds a layer of this root."""
        return f"{layer}_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'")

    def register(self, layer: str, table: str) -> None:
        """Point the catalog table of ``table`` at the current version."""
        path = self.current_path(layer, table)
        if path is None:
            return
        self.ensure_layer(layer)
        name = f"{self.database(layer)}.{table}"
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def publish_view(self, layer: str, view: str, source_layer: str, table: str) -> DataFrame:
        """Create or replace a pass-through view in ``layer`` over a published table."""
        self.ensure_layer(layer)
        name = f"{self.database(layer)}.{view}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {self.database(source_layer)}.{table}")
        return self.spark.table(name)

    def attach(self) -> None:
        """Register every published table below the root (after a restart)."""
        for layer in LAYERS:
            for table in self.tables(layer):
                self.register(layer, table)

    def tables(self, layer: str) -> list[str]:
        """Names of the published tables of a layer."""
        base = self._Path(f"{self.root}/{layer}")
        if not self._fs.exists(base):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(base) if status.isDirectory()]
        return sorted(name for name in names if self.exists(layer, name))

    # -- small markers --------------------------------------------------------

    def write_marker(self, path: str, text: str) -> bool:
        """Write a small write-once text file atomically (write aside, then rename).

        Returns False, leaving the existing file as it is, when another run
        already wrote the marker.
        """
        target = self._Path(path)
        tmp = self._Path(f"{path}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(tmp, False)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
        return bool(self._fs.rename(tmp, target))

    def read_marker(self, path: str) -> str | None:
        target = self._Path(path)
        if not self._fs.exists(target):
            return None
        stream = self._fs.open(target)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def path_exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))
