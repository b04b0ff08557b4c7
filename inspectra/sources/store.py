"""Where jobs write: the shared work folder and a store of atomically published tables.

Intermediate and published tables live under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach.  A local session
without that setting (tests, a laptop) gets a fresh temporary folder; a
cluster session without it is refused, because a machine-local folder would
not survive the loss of an executor.

``TableStore`` publishes a table by writing it to a new version folder and
then writing one commit record, in a folder of its own, to the store's
commit log (so concurrent publishes never share a write folder).  Readers resolve a
table through the log, so a table is visible completely or not at all, and
a restarted build can see which steps already finished.  Each commit carries the ``run``
that the store was set to, so that one night's build tells its own tables from an earlier night's.

A table that is merged into night after night can be kept in parts by a hash of its key.  Its commit
names one folder per part, and a merge reads and writes only the parts that hold changed keys.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parts of a table kept by key, unless a caller names another number; one task writes one part.
PARTS = 16
PART = "hash_part"
_PART_FOLDER = re.compile(rf"/parts-(\d+)/{PART}=(\d+)$")

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("run", T.StringType()),
    ]
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up only where the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="inspectra-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one job's written tables, inside the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def _part_of(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias(PART)


class TableStore:
    """Versioned tables under one root folder, published atomically through a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._published: dict[str, str] = {}
        self._rows: dict[str, int] = {}
        self.run = ""

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.log_path}/*")
        except Exception as err:  # a store without any commit yet has no log folder
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def committed(self, run: str | None = None, before: str | None = None) -> dict[str, str]:
        """Latest committed location per table name (a few rows of metadata).

        Only commits of ``run``, or of runs that sort before ``before``, if given.
        """
        log = self._commits()
        if log is None:
            return {}
        if run is not None:
            log = log.where(F.col("run") == run)
        if before is not None:
            log = log.where(F.col("run") < before)
        latest = log.groupBy("table_name").agg(F.max_by("location", "committed_at").alias("location"))
        return {r["table_name"]: r["location"] for r in latest.collect()}

    def has(self, name: str) -> bool:
        return name in self.committed()

    def read(self, name: str) -> DataFrame:
        location = self.committed().get(name)
        if location is None:
            raise KeyError(f"table {name} has not been published in {self.root}")
        return self.load(location)

    def load(self, location: str) -> DataFrame:
        """The version that a commit names: one folder, or several (parts, or rows added later), each on a line."""
        return self.spark.read.parquet(*location.split("\n"))

    def publish(
        self,
        df: DataFrame,
        name: str,
        layout_by: Sequence[str] = (),
        partitions: int | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and commit it; returns the written table.

        A failure before the commit leaves the previous version visible.
        """
        written, location = self.write(df, name, layout_by, partitions)
        self.commit(name, location, written)
        return written

    def write(
        self, df: DataFrame, name: str, layout_by: Sequence[str] = (), partitions: int | None = None
    ) -> tuple[DataFrame, str]:
        """Write ``df`` as a version of ``name`` that nobody sees yet; returns it read back, and where it lies.

        ``layout_by`` range-partitions and sorts the rows by those columns
        before writing (clustering), so range filters on them skip files.
        """
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        out = df
        if layout_by:
            n = partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, *layout_by).sortWithinPartitions(*layout_by)
        out.write.mode("errorifexists").parquet(location)
        return self.spark.read.parquet(location), location

    def append(self, df: DataFrame, name: str, earlier: str) -> DataFrame:
        """Commit as ``name`` the version at ``earlier`` with the rows of ``df`` added; writes only these."""
        location = f"{earlier}\n{self.write(df, name)[1]}"
        written = self.load(location)
        self.commit(name, location, written)
        return written

    def publish_parts(self, df: DataFrame, name: str, keys: Sequence[str], parts: int = PARTS) -> DataFrame:
        """Write ``df`` in ``parts`` parts by a hash of ``keys`` and commit it; returns the written table."""
        return self._commit_parts(name, self._write_parts(df, name, keys, parts), df, parts)

    def merge_parts(
        self, name: str, earlier: str, batch: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Commit as ``name`` the version at ``earlier`` with ``batch`` merged in; returns the new table.

        ``earlier`` is the location of a version in parts by the same ``keys``.  ``merge(rows, batch)`` gets the
        rows of the parts that hold keys of the batch and returns what takes their place.  All other parts
        keep their files, unless the batch has other columns than the table: then all are written again.
        """
        found = [_PART_FOLDER.search(folder) for folder in earlier.split("\n")]
        if None in found:
            raise ValueError(f"the earlier version of {name} is not kept in parts")
        parts, folders = int(found[0][1]), {int(f[2]): f.string for f in found}
        target, (batch, _) = self.load(earlier), self.write(batch, name)
        shape = lambda df: [(f.name, f.dataType) for f in df.schema.fields]
        if shape(target) == shape(batch):
            touched = {r[0] for r in batch.select(_part_of(keys, parts)).distinct().collect()}  # at most one row per part
        else:
            touched = set(range(parts))
        old = [folders[part] for part in sorted(touched & folders.keys())]
        merged = merge(self.spark.read.parquet(*old) if old else target.limit(0), batch)
        fresh = self._write_parts(merged, name, keys, parts) if touched else {}
        kept = {part: folder for part, folder in folders.items() if part not in touched}
        return self._commit_parts(name, kept | fresh, merged, parts)

    def _write_parts(self, df: DataFrame, name: str, keys: Sequence[str], parts: int) -> dict[int, str]:
        """Write ``df`` in parts; returns the folder of every part that has rows."""
        folder = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}/parts-{parts}"
        df.withColumn(PART, _part_of(keys, parts)).repartition(PART).write.partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(f"{PART} int").parquet(folder).select(PART).distinct()
        return {r[0]: f"{folder}/{PART}={r[0]}" for r in written.collect()}

    def _commit_parts(self, name: str, folders: dict[int, str], like: DataFrame, parts: int) -> DataFrame:
        if not folders:  # a table without rows still needs a file that tells its columns
            folders = {0: f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}/parts-{parts}/{PART}=0"}
            like.limit(0).write.parquet(folders[0])
        location = "\n".join(folders[part] for part in sorted(folders))
        written = self.load(location)
        self.commit(name, location, written)
        return written

    def commit(self, name: str, location: str, written: DataFrame) -> None:
        """Make a written version the latest one."""
        rows = written.count()
        record = self.spark.createDataFrame(
            [(name, location, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), self.run)], _COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.log_path}/{uuid.uuid4().hex}")
        self._published[name] = location
        self._rows[name] = rows

    def rows_published(self, name: str) -> int:
        """Row count of the version of ``name`` this store object published last."""
        return self._rows[name]

    def location(self, name: str) -> str:
        """Where the latest committed version of ``name`` lives."""
        return self._published.get(name) or self.committed()[name]

    def row_counts(self) -> DataFrame:
        """Row count of every committed version, for volume monitoring."""
        log = self._commits()
        if log is None:
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)
        return log
