"""Versions of a set of stored tables, published in one step.

Parquet tables can't be changed in place, and a job that replaces several of
them may stop half way.  So each change writes new folders, and a manifest,
written last, says which folders make up the new version.  Readers follow the
latest manifest: they see all tables of a version or none.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """A path and its file system, wherever it lies."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


class TableVersions:
    """The versions in one folder; one run at a time may publish there."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._made: set[str] = set()

    def _manifests(self) -> list[str]:
        path, fs = file_system(self.spark, f"{self.folder}/manifests")
        if not fs.exists(path):
            return []
        return sorted(s.getPath().toString() for s in fs.listStatus(path) if s.getPath().getName().endswith(".json"))

    def _paths(self, manifest: str) -> dict[str, str]:
        path, fs = file_system(self.spark, manifest)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def version(self) -> int:
        """Number of the latest version, 0 before the first."""
        found = self._manifests()
        return int(found[-1].rsplit("/", 1)[-1].removesuffix(".json")) if found else 0

    def paths(self) -> dict[str, str]:
        """Folder of every table of the latest version."""
        found = self._manifests()
        return self._paths(found[-1]) if found else {}

    def read(self, name: str) -> DataFrame:
        """A table of the latest version."""
        return self.spark.read.parquet(self.paths()[name])

    def parts(self, name: str, numbers: list[int] | None = None) -> list[str]:
        """Folders of a table's parts in the latest version, of all or of the given numbers."""
        found = {int(k.rsplit("/", 1)[-1]): p for k, p in self.paths().items() if k.startswith(f"{name}/")}
        return [p for n, p in sorted(found.items()) if numbers is None or n in numbers]

    def publish(self, tables: dict[str, DataFrame], by_part: str | None = None) -> int:
        """Write new tables and make them, with all others as they are, the latest version.

        The tables may be computed from the latest version.  A run that stops
        before the end leaves that version as it is.  A table with the column
        ``by_part``, a number, is written in parts; only the parts that it has
        rows of are replaced.
        """
        number, paths = self.version() + 1, self.paths()
        new = {name: f"{self.folder}/tables/{name}-{uuid.uuid4().hex}" for name in tables}
        self._made.update(new.values())
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(lambda name: tables[name].write.option("compression", "zstd")
                          .partitionBy(*[by_part] * (by_part in tables[name].columns)).parquet(new[name]), tables))
        for name in [n for n, df in tables.items() if by_part in df.columns]:
            path, fs = file_system(self.spark, whole := new.pop(name))
            written = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
            parts = {f"{name}/{part.split('=')[1]}": f"{whole}/{part}" for part in written}
            self._made.update(parts.values())
            self._made.discard(whole)
            new |= parts
        draft, fs = file_system(self.spark, f"{self.folder}/manifests/{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(paths | new, indent=1).encode()))
        out.close()
        final, _ = file_system(self.spark, f"{self.folder}/manifests/{number:08d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another run has published version {number} of {self.folder}")
        return number

    def remove_old(self) -> list[str]:
        """Remove tables that this object wrote and the latest version no longer uses.

        Returns folders of older versions that earlier runs wrote; these stay
        until whoever runs the jobs removes them.
        """
        current = set(self.paths().values())
        for old in self._made - current:
            path, fs = file_system(self.spark, old)
            fs.delete(path, True)
        before = {p for manifest in self._manifests() for p in self._paths(manifest).values()} - current - self._made
        return sorted(p for p in before if (at := file_system(self.spark, p))[1].exists(at[0]))
