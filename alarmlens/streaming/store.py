"""A stored table that keeps the latest row of every key, merged batch by batch.

A merge writes its rows as changes, split by day. Once several changes have
piled up, the days that they touch are written anew as a snapshot, and the
other days stay as they are. A small manifest lists the folders that make up
the table. It is written last, so readers see a merge whole or not at all, and
they open the current snapshot and the latest changes only.

A merge that is repeated after a stop starts from the manifest before it and
ends in the same table. Folders that no manifest lists any more are left in
place for readers that still use them; :meth:`MergedStore.unlisted` names them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmlens.functions.time import utc_date

SNAPSHOT, CHANGES = "snapshot", "changes"
_MANIFEST = "kind string, written long, day string"
# Changes that pile up before the days they touch are written anew.
MOST_CHANGES = 8


def day_text(time_col: str | None):
    """UTC day of a time as text, which names a partition of the store; ``none`` without a time."""
    return F.lit("none") if time_col is None else F.coalesce(utc_date(time_col).cast("string"), F.lit("none"))


@dataclass(frozen=True)
class MergedStore:
    """The table under ``root``: its columns, key, order (the greatest row wins) and the time that gives its days, if any."""

    root: str
    schema: T.StructType
    group: Sequence[str]
    order: Sequence[str]
    time_col: str | None

    def manifest(self, spark: SparkSession, before: int | None = None) -> tuple[int, list[T.Row]]:
        """The last merge (-1 if none), at most ``before`` - 1, and the folders that make up the table after it."""
        slots = []
        for slot in (0, 1):
            path = f"{self.root}/manifest/slot={slot}"
            if _exists(spark, path):
                rows = spark.read.schema(f"merge long, {_MANIFEST}").parquet(path).collect()
                slots.append((rows[0].merge, [row for row in rows if row.kind]))
        slots = [(merge, rows) for merge, rows in slots if before is None or merge < before]
        return max(slots, key=lambda slot: slot[0], default=(-1, []))

    def latest(self, rows: DataFrame) -> DataFrame:
        """The greatest row of every key."""
        others = [name for name in self.schema.names if name not in self.group]
        kept = rows.groupBy(*self.group).agg(F.max_by(F.struct(*others), F.struct(*self.order)).alias("_kept"))
        return kept.select(*[F.col(name if name in self.group else f"_kept.{name}").alias(name) for name in self.schema.names])

    def read(self, spark: SparkSession, days: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
        """The latest row of every key, on the given days only if any are given."""
        wanted = None if days is None else set(days)
        folders = [f for f in self.manifest(spark, before)[1] if wanted is None or f.day in wanted]
        parts = Counter(f.day for f in folders)
        # Every folder has each key once, so days with a single one are in order as they are.
        quiet = [f for f in folders if parts[f.day] == 1]
        changed = [f for f in folders if parts[f.day] > 1]
        rows = self._open(spark, quiet)
        return rows.unionByName(self.latest(self._open(spark, changed))) if changed else rows

    def merge(self, rows: DataFrame, merge: int, most_changes: int = MOST_CHANGES, unique: bool = False) -> None:
        """Merge rows into the table as merge number ``merge``; numbers rise by one.

        With ``unique``, the rows have each key once already.
        """
        spark = rows.sparkSession
        _, folders = self.manifest(spark, merge)
        self._write(rows.select(*self.schema.names) if unique else self.latest(rows), CHANGES, merge)
        folders = folders + self._written(spark, CHANGES, merge)
        if len({f.written for f in folders if f.kind == CHANGES}) > most_changes:
            touched = {f.day for f in folders if f.kind == CHANGES}
            self._write(self.latest(self._open(spark, [f for f in folders if f.day in touched])), SNAPSHOT, merge)
            folders = [f for f in folders if f.day not in touched] + self._written(spark, SNAPSHOT, merge)
        # Two slots take turns, so the last manifest stays whole while the next is written. The first row marks the merge.
        listed = [(merge, None, None, None), *[(merge, f.kind, f.written, f.day) for f in folders]]
        manifest = spark.createDataFrame(listed, f"merge long, {_MANIFEST}").coalesce(1)
        manifest.write.mode("overwrite").parquet(f"{self.root}/manifest/slot={merge % 2}")

    def unlisted(self, spark: SparkSession) -> list[str]:
        """Folders that neither of the last two manifests lists. They may be deleted once no reader uses them."""
        last, folders = self.manifest(spark)
        used = {self._path(f) for f in folders + self.manifest(spark, last)[1]}
        kinds = [(kind, path) for kind in (SNAPSHOT, CHANGES) for path in _folders(spark, f"{self.root}/{kind}")]
        return sorted(day for _, path in kinds for day in _folders(spark, path) if day not in used)

    def _path(self, folder: T.Row) -> str:
        return f"{self.root}/{folder.kind}/merge={folder.written}/day={folder.day}"

    def _open(self, spark: SparkSession, folders: list[T.Row]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self._path(f) for f in folders]).select(*self.schema.names)

    def _write(self, rows: DataFrame, kind: str, merge: int) -> None:
        # Rebalancing gives each day few files, and a long day several tasks.
        by_day = rows.withColumn("day", day_text(self.time_col)).hint("rebalance", "day")
        by_day.write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/{kind}/merge={merge}")

    def _written(self, spark: SparkSession, kind: str, merge: int) -> list[T.Row]:
        folders = _folders(spark, f"{self.root}/{kind}/merge={merge}")
        return [T.Row(kind=kind, written=merge, day=path.rsplit("day=", 1)[1]) for path in folders]


def _file_system(spark: SparkSession, path: str):
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder has been written to its end."""
    system, file = _file_system(spark, f"{path}/_SUCCESS")
    return system.exists(file)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the partition folders under ``path``."""
    system, file = _file_system(spark, path)
    if not system.exists(file):
        return []
    names = [entry.getPath().getName() for entry in system.listStatus(file) if entry.isDirectory()]
    return [f"{path}/{name}" for name in names if "=" in name]
