"""A keyed table kept as committed Parquet snapshots and changes.

Plain Parquet has no in-place update.  A replacement writes a whole snapshot
folder ``v=<n>``; a merge writes only its own rows, as ``changes=<n>``, and every
sixteenth one also writes a snapshot.  The table is the highest committed snapshot
with the changes after it, the newest load of a key winning (a folder is committed
once Spark's ``_SUCCESS`` marker is there).  A merge stopped half-way leaves an
uncommitted folder that readers ignore and the next merge overwrites, so a resumed
or repeated merge ends with the same table.  Listing uses Hadoop's file system API,
so any store the cluster can write (HDFS, object stores, local disk) works.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from workledger.operators import versions
from workledger.sources import sinks

_FOLDER = re.compile(r"^(v|changes)=(\d+)$")
SNAPSHOT_EVERY = 16


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def committed(self, kind: str = "v") -> list[int]:
        """Numbers of the committed snapshots, or of the committed ``changes``, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            m = _FOLDER.match(status.getPath().getName())
            if m and m.group(1) == kind and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(2)))
        return sorted(found)

    def _path(self, n: int, kind: str = "v") -> str:
        return f"{self.root}/{kind}={n:08d}"

    def _stored(self, before: int | None) -> list[DataFrame]:
        """The last snapshot, and the changes after it if there are any."""
        done = [n for n in self.committed() if before is None or n < before]
        if not done:
            raise FileNotFoundError(f"no committed snapshot in {self.root}")
        snapshot = self.spark.read.parquet(self._path(done[-1]))
        changes = [self._path(n, "changes") for n in self.committed("changes") if n > done[-1] and (before is None or n < before)]
        return [snapshot, self.spark.read.schema(snapshot.schema).parquet(*changes)] if changes else [snapshot]

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of its last write, or as of the last write older than ``before``."""
        snapshot, *changes = self._stored(before)
        return versions.merge_latest(snapshot, *changes) if changes else snapshot

    def load_times(self, before: int | None = None) -> DataFrame:
        """``loaded_at`` of all stored rows, replaced ones included, which takes no merge.  The greatest is that of the table."""
        return reduce(DataFrame.union, [rows.select(versions.VERSION) for rows in self._stored(before)])

    def _next(self) -> int:
        return max(self.committed() + self.committed("changes"), default=0) + 1

    def exists(self) -> bool:
        return bool(self.committed())

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Commit ``df`` as snapshot ``version`` (default: the next one).

        Writing the same version again replaces it, which makes a repeated
        micro-batch (same version number) harmless.
        """
        if version is None:
            version = self._next()
        sinks.write_parquet(df, self._path(version))
        return version

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Upsert ``batch`` by assignment id, the newest load winning."""
        version = self._next() if version is None else version
        snapshot = self.committed()[-1]
        columns = self.spark.read.parquet(self._path(snapshot)).columns
        sinks.write_parquet(versions.current_state(batch.select(*columns)), self._path(version, "changes"))
        if version - snapshot >= SNAPSHOT_EVERY:
            self.replace(self.read(before=version + 1), version)
        return version

    def upsert(self, updates: DataFrame, keys: list[str], version: int | None = None) -> int:
        """Replace the rows whose ``keys`` appear in ``updates`` and add new keys.

        Keys are compared NULL-safe, so a NULL key is a key like any other.
        """
        if not [n for n in self.committed() if version is None or n < version]:
            return self.replace(updates, version)
        current = self.read(before=version)
        cond = [current[k].eqNullSafe(updates[k]) for k in keys]
        kept = current.join(updates, cond, "left_anti")
        return self.replace(kept.unionByName(updates.select(*current.columns)), version)
