"""Stored tables in a folder, published together through commit records.

A publish writes every new table version to a fresh folder, then writes one
small commit record naming the folders of all tables. Readers follow the
newest commit, so a publish cut short (a lost driver, a failed write) leaves
no visible change and is simply done again. Tables are either replaced
(state tables) or extended (logs such as the load report) by a publish. A log
can also be narrowed: its earlier folders then count only as far as a
condition holds, and their files stay as they are.

A large table can be kept in buckets of its key, each a folder of its own. An
upsert then rewrites the buckets that hold a written key and takes over the
other folders. A bucket's name tells the number of buckets, such as
``_bucket=00007-by-00032``. Buckets are the parts into which Spark deals rows by
the hash of a key, so one shuffle serves both the upsert's join and the writing.

This is a plain folder layout on the cluster's shared file system, written
and read only through Spark; it assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roster.operators.keys import latest_per_key
from roster.session import COMPRESSION
from roster.sources.tables import folder_names

_COMMIT_SCHEMA = "seq INT, tables STRING, meta STRING"
_BUCKET = "_bucket"
# Rows of a bucket: some tens of MB of Parquet for a narrow table.
BUCKET_ROWS = 1_000_000


def _bucket_of(key: str, count: int) -> Column:
    return F.format_string(f"%05d-by-{count:05d}", F.pmod(F.hash(key), F.lit(count)))


def dealt_upsert(before: DataFrame, delta: DataFrame, key: str, count: int, order: Column | None = None) -> DataFrame:
    """An upsert whose rows are dealt by ``key`` into ``count`` partitions; both tables are shuffled once.

    Both have one row per key. With ``order`` the delta may have several, of
    which that with the greatest counts; it is found where they were dealt to.
    An anti-join would be planned below the dealing, and its rows then dealt again.
    """
    values = [c for c in before.columns if c != key]
    old, new = before.repartition(count, key), delta.repartition(count, key)
    if order is not None:
        new = latest_per_key(new, key, order, values)
    old, new = (df.select(key, F.struct(*values).alias(side)) for df, side in ((old, "_old"), (new, "_new")))
    return old.join(new, key, "full").select(key, F.coalesce("_new", "_old").alias("_row")).select(
        *[F.col(key) if c == key else F.col(f"_row.{c}") for c in before.columns]
    )


class TableStore:
    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_rows = bucket_rows
        self._seq, self._tables, self._meta = self._load_latest()

    # -- commits -----------------------------------------------------------
    def _load_latest(self):
        """The newest whole commit; one that was cut short left a folder without a record."""
        for name in sorted(folder_names(self.spark, f"{self.root}/_commits"), reverse=True):
            found = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/{name}").collect()
            if found:
                tables = json.loads(found[0].tables)
                # earlier releases named folders only, without conditions
                parts = {t: [(p, None) if isinstance(p, str) else tuple(p) for p in old] for t, old in tables.items()}
                return found[0].seq, parts, json.loads(found[0].meta)
        return 0, {}, {}

    @property
    def seq(self) -> int:
        return self._seq

    @property
    def meta(self) -> dict:
        return dict(self._meta)

    def has(self, name: str) -> bool:
        return name in self._tables

    def paths(self, name: str) -> list[str]:
        """Folders of a table's current version."""
        return [path for path, _ in self._tables.get(name, [])]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The current version of a table; an empty frame of ``schema`` if absent."""
        parts = self._tables.get(name)
        if not parts:
            if schema is None:
                raise KeyError(f"no stored table {name!r}")
            return self.spark.createDataFrame([], schema)
        paths = {}
        for path, condition in parts:
            paths.setdefault(condition, []).append(path)
        frames = [self.spark.read.parquet(*p) if c is None else self.spark.read.parquet(*p).filter(c) for c, p in paths.items()]
        return reduce(DataFrame.unionByName, frames)

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a fresh folder; invisible until a commit names it."""
        path = self._fresh(name)
        df.write.parquet(path, compression=COMPRESSION)
        return path

    def stage_buckets(self, name: str, df: DataFrame, key: str, count: int) -> list[str]:
        """Write ``df`` in ``count`` buckets of ``key``; the folders of those that hold rows."""
        return self._write_buckets(name, df.repartition(count, key), key, count)

    def _write_buckets(self, name: str, dealt: DataFrame, key: str, count: int) -> list[str]:
        """Write rows of which each task holds those of one bucket or a few."""
        path = self._fresh(name)
        dealt.withColumn(_BUCKET, _bucket_of(key, count)).write.partitionBy(_BUCKET).parquet(path, compression=COMPRESSION)
        folders = [f"{path}/{found}" for found in folder_names(self.spark, path) if found.startswith(_BUCKET)]
        return sorted(folders) or [self.stage(name, dealt)]

    def stage_whole(self, name: str, df: DataFrame, key: str, rows: int) -> list[str]:
        """Write all of a table, in as many buckets as ``rows`` ask for."""
        return self.stage_buckets(name, df, key, self._bucket_count(rows))

    def _bucket_count(self, rows: int) -> int:
        return -(-rows // self.bucket_rows) or 1

    def stage_upsert(self, name: str, delta: DataFrame, key: str) -> list[str]:
        """The folders of table ``name`` after an upsert of ``delta``, which has one row per key."""
        return self.stage_writes(name, self.read_staged(self.stage(f"{name}_delta", delta)), key)

    def stage_writes(self, name: str, writes: DataFrame, key: str, order: Column | None = None) -> list[str]:
        """The folders of table ``name`` after an upsert of ``writes``, which are read from stored files.

        If a key was written several times, ``order`` tells the last write.
        Only buckets with a written key are written. A table that is not in
        buckets yet, or has outgrown them twofold, is written anew.
        """
        current = self.read(name)
        rows = max(current.count(), writes.count())  # from the files' footers
        buckets, count = self._buckets(name)
        if not all(buckets.values()) or rows > 2 * count * self.bucket_rows:
            count = self._bucket_count(rows)
            return self._write_buckets(name, dealt_upsert(current, writes, key, count, order), key, count)
        old, kept = self._touched(buckets, writes, key, count)
        if old is None:
            return kept
        before = self.spark.read.parquet(*old) if old else current.limit(0)
        return kept + self._write_buckets(name, dealt_upsert(before, writes, key, count, order), key, count)

    def stage_change(self, name: str, change: Callable[[DataFrame], DataFrame], key: str) -> list[str]:
        """The folders of table ``name`` after ``change`` gave some rows other values than their ``key``.

        ``change`` adds the boolean ``_changed``. Rows stay in their buckets, so
        none is shuffled, and buckets without a changed row are taken over.
        """
        buckets, count = self._buckets(name)
        if not all(buckets.values()):
            return [self.stage(name, change(self.read(name)).drop("_changed"))]
        old, kept = self._touched(buckets, change(self.read(name)).filter("_changed"), key, count)
        if not old:
            return kept
        return kept + self._write_buckets(name, change(self.spark.read.parquet(*old)).drop("_changed"), key, count)

    def _buckets(self, name: str) -> tuple[dict[str, re.Match | None], int]:
        """A table's folders with what their names tell of the bucket, and the number of buckets."""
        buckets = {path: re.search(rf"/{_BUCKET}=(\d+-by-(\d+))$", path) for path in self.paths(name)}
        return buckets, max((int(found[2]) for found in buckets.values() if found), default=0)

    @staticmethod
    def _touched(buckets: dict[str, re.Match], rows: DataFrame, key: str, count: int) -> tuple[list[str] | None, list[str]]:
        """The folders of buckets that ``rows`` fall into (None if there are no rows), and the others."""
        # no more labels than there are buckets
        touched = {row[0] for row in rows.select(_bucket_of(key, count)).distinct().collect()}
        old = [path for path, found in buckets.items() if found[1] in touched]
        return old if touched else None, [path for path in buckets if path not in old]

    def _fresh(self, name: str) -> str:
        return f"{self.root}/tables/{name}/{self._seq + 1:06d}-{uuid.uuid4().hex[:8]}"

    def read_staged(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def publish(
        self,
        replace: dict[str, str | list[str]] | None = None,
        append: dict[str, str] | None = None,
        meta: dict | None = None,
        reset: tuple[str, ...] = (),
        narrow: dict[str, str] | None = None,
    ) -> int:
        """Make staged folders current in one commit record.

        ``replace`` maps a table to the folder or folders that become its only
        version, ``append`` adds a folder to a table's versions, and ``reset``
        tables are forgotten before the appends. ``narrow`` gives an SQL
        condition that rows of a table's earlier folders must meet from now on.
        """
        tables = {k: list(v) for k, v in self._tables.items() if k not in reset}
        for name, condition in (narrow or {}).items():
            tables[name] = [(p, condition if c is None else f"({c}) AND ({condition})") for p, c in tables.get(name, [])]
        for name, path in (replace or {}).items():
            tables[name] = [(p, None) for p in ([path] if isinstance(path, str) else path)]
        for name, path in (append or {}).items():
            tables.setdefault(name, []).append((path, None))
        seq = self._seq + 1
        record = self.spark.createDataFrame(
            [(seq, json.dumps(tables), json.dumps(meta or {}))], _COMMIT_SCHEMA
        )
        # a folder for each attempt: one that was cut short stays empty and in nobody's way
        record.coalesce(1).write.json(f"{self.root}/_commits/{seq:06d}-{uuid.uuid4().hex[:8]}")
        self._seq, self._tables, self._meta = seq, tables, dict(meta or {})
        return seq

    def fork(self, root: str) -> "TableStore":
        """A store of its own that starts with this one's tables; their files are shared, not copied."""
        other = TableStore(self.spark, root, self.bucket_rows)
        other._tables = {name: list(parts) for name, parts in self._tables.items()}
        other.publish(meta=self._meta)
        return other
