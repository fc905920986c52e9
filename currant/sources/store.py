"""The warehouse store: named Parquet tables with atomic replacement.

A table is a folder of numbered versions, ``<root>/<name>/v=<n>``.  A writer
fills a new version and marks it complete with Spark's ``_SUCCESS`` file;
readers take the newest complete version.  Replacing a table therefore never
shows readers an empty or half-written table, and a job may read a table and
write its replacement in one run.  Appends add a numbered part inside the
current version; a part may carry the name of the run that wrote it.  Nothing is deleted; old versions stay for audit or rollback.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- listing -----------------------------------------------------------
    def _children(self, path: str, prefix: str) -> list[tuple[int, str]]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        out = []
        for status in self._fs.listStatus(p):
            name = status.getPath().getName()
            m = re.fullmatch(re.escape(prefix) + r"(\d+)(-.*)?", name)
            if m and status.isDirectory():
                out.append((int(m.group(1)), status.getPath().toString()))
        return sorted(out)

    def _complete(self, path: str) -> bool:
        return self._fs.exists(self._Path(f"{path}/_SUCCESS"))

    def _current_version(self, name: str) -> tuple[int, str] | None:
        done = [(n, p) for n, p in self._children(f"{self.root}/{name}", "v=") if self._complete_version(p)]
        return done[-1] if done else None

    def _complete_version(self, path: str) -> bool:
        """A version exists once its first part (the replacing write) is
        complete; appended parts count only when complete themselves, so an
        append interrupted by a failure never hides the table."""
        if self._complete(path):
            return True
        parts = self._children(path, "part=")
        return bool(parts) and parts[0][0] == 0 and self._complete(parts[0][1])

    def exists(self, name: str) -> bool:
        return self._current_version(name) is not None

    def complete_paths(self, name: str) -> list[str]:
        """The complete part folders of a table's current version."""
        current = self._current_version(name)
        if current is None:
            return []
        _, path = current
        parts = [p for _, p in self._children(path, "part=") if self._complete(p)]
        return parts or [path]

    def tables(self, prefix: str) -> list[str]:
        """Names of the tables in folder ``prefix`` (one level down)."""
        p = self._Path(f"{self.root}/{prefix}")
        if not self._fs.exists(p):
            return []
        return sorted(f"{prefix}/{st.getPath().getName()}" for st in self._fs.listStatus(p) if st.isDirectory())

    # -- reading -----------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest complete version; an absent table reads as empty when a
        schema is given."""
        current = self._current_version(name)
        if current is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*self.complete_paths(name))

    # -- writing -----------------------------------------------------------
    def replace(self, name: str, df: DataFrame, label: str = "") -> str:
        """Write ``df`` as the table's next version; readers switch when it is complete."""
        versions = self._children(f"{self.root}/{name}", "v=")
        n = versions[-1][0] + 1 if versions else 1
        path = f"{self.root}/{name}/v={n}/part=0{label}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def append(self, name: str, df: DataFrame, run_id: str | None = None) -> str:
        """Add ``df`` as a new part of the current version (a first version if none).
        With ``run_id`` a run adds one part at most: when its part is complete,
        repeating the append writes nothing."""
        label = "" if run_id is None else f"-{run_id}"
        current = self._current_version(name)
        if current is None:
            return self.replace(name, df, label)
        _, vpath = current
        parts = self._children(vpath, "part=")
        if run_id is not None:
            for number, path in parts:
                if path.endswith(f"/part={number}{label}") and self._complete(path):
                    return path
        n = parts[-1][0] + 1 if parts else 1
        path = f"{vpath}/part={n}{label}"
        df.write.mode("errorifexists").parquet(path)
        return path
