"""Parquet tables with appends, upserts and atomic multi-table commits.

Each write goes to a new directory under ``<root>/<table>``. It becomes visible once the manifest
``<root>/commits/<number>`` exists, which lists the directories of every table. Files are never modified
or deleted, so a job that fails at any point leaves the tables unchanged. The cost of an update scales
with the buckets it touches. A store supports one writer at a time and any number of readers.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelflow import filesystem
from panelflow.operators.joins import filter_by_keys
from panelflow.operators.ordering import keep_last

# Marks a DataFrame as already partitioned by ``TableStore.sharded``.
SHARD_COLUMN = "bucket_shard"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. A table without a ``key`` is append-only.

    In a keyed table, the current row for a key is the greatest by ``order``, by default the last written.
    Rows are bucketed by a hash of the ``lookup`` columns, if any. Set ``compacted=False`` to skip
    compaction for a large log that jobs never look up. ``group`` is a subset of the key columns with
    few keys per value; rows in a group are shuffled together, which improves compression.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    order: str = "commit_no"
    lookup: tuple[str, ...] = ()
    compacted: bool = True
    group: tuple[str, ...] = ()

    def stored_schema(self) -> StructType:
        """Return the schema of the table's files, including the metadata columns."""
        return StructType.fromDDL(f"{self.schema}, commit_no BIGINT, withdrawn BOOLEAN")


@dataclass(frozen=True)
class _Commit:
    """A commit manifest. ``tiers`` lists each table's directories by bucket and compaction tier."""

    number: int
    label: str | None
    buckets: int
    tiers: dict[str, dict[str, list[list[str]]]] = field(default_factory=dict)


class TableStore:
    """A transactional store for the tables under ``root``.

    When a bucket has ``compact_after`` directories in one tier, they are compacted into one in the next tier.
    This keeps reads fast, and each row is rewritten only a logarithmic number of times. The first commit
    fixes the number of ``buckets``, by default one per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_after: int = 8,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.compact_after = compact_after
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._open_commit: _Commit | None = None

    def commit_count(self) -> int:
        """Return the number of completed commits, using binary search instead of a directory listing."""

        def is_absent(commit_no: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_path(commit_no))

        upper_bound = 1
        while not is_absent(upper_bound - 1):
            upper_bound *= 2
        if upper_bound == 1 and filesystem.list_names(
            self.spark, f"{self.root}/commits"
        ):
            raise ValueError(
                f"The commits of the store {self.root} are not numbered from 0"
            )
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_absent
        )

    def committed(self) -> "TableStore":
        """Return a view of the store that excludes uncommitted writes, as other readers see it."""
        return TableStore(self.spark, self.root, self.compact_after, self._buckets)

    def last_label(self) -> str | None:
        """Return the label of the latest completed commit."""
        return self._last_commit().label

    @contextmanager
    def commit(self, label: str) -> Iterator[None]:
        """Commit all writes in the block atomically if it exits without an error.

        Until then, they are visible only to reads through this instance.
        """
        last_commit = self._last_commit()
        self._open_commit = commit = replace(
            last_commit, number=last_commit.number + 1, label=label
        )
        try:
            yield
            temp_path = f"{self.root}/commit-{uuid.uuid4().hex}"
            filesystem.write_text(self.spark, temp_path, json.dumps(asdict(commit)))
            filesystem.move(self.spark, temp_path, self._commit_path(commit.number))
        finally:
            self._open_commit = None

    def sharded(self, table: Table, df: DataFrame) -> DataFrame:
        """Repartition by a new ``SHARD_COLUMN``, a hash of the ``lookup`` columns that subdivides the buckets.

        Operations whose keys include it need no further shuffle, and neither does the ``write`` of their result.
        """
        num_buckets = (self._open_commit or self._last_commit()).buckets
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.withColumn(
            SHARD_COLUMN,
            self._bucket_of(table, math.ceil(2 * num_partitions / num_buckets)),
        ).repartition(SHARD_COLUMN)

    def write(
        self,
        table: Table,
        df: DataFrame,
        withdrawn: Column | bool = False,
        folder: Column | None = None,
    ) -> DataFrame:
        """Append or upsert ``df`` and return the rows as stored. Call at most once per table and commit.

        Rows where ``withdrawn`` is true are tombstones that delete their key. ``folder`` is a named
        column to partition the files by.
        """
        if self._open_commit is None:
            raise RuntimeError("Tables can only be written inside a commit")
        metadata_cols = {
            "commit_no": F.lit(self._open_commit.number),
            "withdrawn": F.lit(withdrawn),
        }
        columns = [
            F.col(column.name).cast(column.dataType) for column in table.stored_schema()
        ]
        with_metadata = df.withColumns(metadata_cols).select(
            *columns, *([] if folder is None else [folder])
        )
        written_dirs = self._add_folders(
            table, with_metadata, tier=0, is_sharded=SHARD_COLUMN in df.columns
        )
        if table.compacted:
            self._compact(table)
        return self._scan(table, written_dirs).drop("commit_no", "withdrawn")

    def write_and_recall(
        self, table: Table, df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Write ``df`` and return all row ``versions``, old and new, of the affected groups."""
        written = self.write(table, df)
        return (
            self.versions(table, matching=written.select(*group_cols))
            if self._open_commit.number
            else written
        )

    def read(
        self, table: Table, matching: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Return a snapshot of the table; later writes don't affect the result.

        ``matching`` filters the result like a semi join. For a keyed table, its columns must be
        part of the key. If they include the ``lookup`` columns, only the matching buckets are read.
        With ``exact=False``, the result may include other keys if that avoids a large join.
        """
        return self.in_force(table, matching, exact).drop("commit_no", "withdrawn")

    def in_force(
        self, table: Table, matching: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Return the same rows as ``read``, with the zero-based ``commit_no`` that wrote each one."""
        df = self.versions(table, matching, exact)
        if table.key and any(
            sum(map(len, tiers)) > 1 for tiers in self._tiers(table).values()
        ):
            df = keep_last(
                df.repartition(*table.group) if table.group else df,
                table.key,
                [table.order],
            )
        return df.filter(~F.col("withdrawn"))

    def versions(
        self, table: Table, matching: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Read like ``in_force``, but keep superseded rows and tombstones, for callers that deduplicate anyway."""
        buckets = self._tiers(table)
        if (
            buckets
            and matching is not None
            and table.lookup
            and set(table.lookup) <= set(matching.columns)
        ):
            matched_buckets = (
                matching.select(self._bucket_of(table)).distinct().collect()
            )
            buckets = {
                name: buckets.get(name, [])
                for name in (f"bucket={row.bucket}" for row in matched_buckets)
            }
        dirs = [
            folder for tiers in buckets.values() for tier in tiers for folder in tier
        ]
        df = self._scan(table, dirs)
        return (
            filter_by_keys(df, matching, exact) if dirs and matching is not None else df
        )

    def _commit_path(self, commit_no: int) -> str:
        return f"{self.root}/commits/{commit_no:09}"

    def _last_commit(self) -> _Commit:
        count = self.commit_count()
        if not count:
            return _Commit(-1, None, self._buckets)
        return _Commit(
            **json.loads(filesystem.read_text(self.spark, self._commit_path(count - 1)))
        )

    def _tiers(self, table: Table) -> dict[str, list[list[str]]]:
        return (self._open_commit or self._last_commit()).tiers.setdefault(
            table.name, {}
        )

    def _bucket_of(self, table: Table, shards_per_bucket: int = 1) -> Column:
        lookup_hash = F.xxhash64(*[F.col(name).cast("string") for name in table.lookup])
        return F.pmod(
            lookup_hash,
            F.lit(
                (self._open_commit or self._last_commit()).buckets * shards_per_bucket
            ),
        ).alias("bucket")

    def _add_folders(
        self, table: Table, df: DataFrame, tier: int, is_sharded: bool = False
    ) -> list[str]:
        """Write ``df`` to new directories in ``tier``, partitioned by any columns after the stored schema."""
        folder = f"{self._open_commit.number:09}-{uuid.uuid4().hex}"
        path = f"{self.root}/{table.name}/{folder}"
        partition_cols = df.columns[len(table.stored_schema()) :]
        if table.lookup:
            bucketed = df.select("*", self._bucket_of(table))
            if not is_sharded:
                bucketed = bucketed.hint("rebalance", "bucket")
            df = bucketed.sortWithinPartitions("bucket", *table.lookup)
            partition_cols = ["bucket", *partition_cols]
        df.write.partitionBy(*partition_cols).parquet(path)

        names = filesystem.list_names(self.spark, path) if table.lookup else [""]
        written_dirs = {
            name: f"{folder}/{name}"
            for name in names
            if not name or name.startswith("bucket=")
        }
        for bucket, bucket_dir in written_dirs.items():
            tiers = self._tiers(table).setdefault(bucket, [])
            tiers.extend([] for _ in range(tier + 1 - len(tiers)))
            tiers[tier].append(bucket_dir)
        return list(written_dirs.values())

    def _compact(self, table: Table, tier: int = 0) -> None:
        """Compact buckets that reached the threshold. Tombstones are kept, since a higher tier may hold their keys."""
        dirs_per_bucket = [
            tiers[tier] for tiers in self._tiers(table).values() if len(tiers) > tier
        ]
        to_compact = [
            dirs for dirs in dirs_per_bucket if len(dirs) >= self.compact_after
        ]
        if to_compact:
            df = self._scan(table, [folder for dirs in to_compact for folder in dirs])
            self._add_folders(
                table,
                keep_last(df, table.key, [table.order]) if table.key else df,
                tier + 1,
            )
            for dirs in to_compact:
                dirs.clear()
            self._compact(table, tier + 1)

    def _scan(self, table: Table, dirs: Iterable[str]) -> DataFrame:
        schema = table.stored_schema()
        paths = [f"{self.root}/{table.name}/{folder}" for folder in dirs]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
