"""Append-only Parquet tables, stored as one directory per numbered commit."""

import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.errors import RowMismatchError
from fraudloom.operators.dedup import last_per_key
from fraudloom.sources.filesystem import Folder, join_path
from fraudloom.sources.schemas import Schema, to_ddl
from fraudloom.sources.tables import create_empty_df, overwrite_partitions

COMPACTED_FILE_BYTES = 256 * 1024 * 1024

_COMMITS_PER_BLOCK = 1000
_SNAPSHOTS_DIR = "_snapshots"
_ALL_VERSIONS, _LATEST_VERSIONS = "all", "latest"


class _Snapshot(NamedTuple):
    """A compaction of commits up to `through` (inclusive): all versions or the latest per key."""

    through: int
    versions: str


def _digest(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum of all values."""
    hash_inputs = [
        expr for name in df.columns for expr in (df[name], df[name].isNull())
    ]
    checksum = F.xxhash64(*hash_inputs, F.to_json(F.struct("*")))
    return tuple(df.agg(F.count("*"), F.sum(checksum.cast("decimal(38,0)"))).first())


@dataclass(frozen=True)
class CommitTable:
    """A single-writer table with atomic commits.

    Each write is staged in a hidden directory and renamed to `block=<thousands>/commit=<number>`,
    so the file system must support atomic directory renames. Existing data is never rewritten or
    deleted: an interrupted job leaves the table unchanged, and the cost of an update is
    proportional to the changed rows. Keyed tables store updated rows in later commits.

    After `compact`, readers load the snapshot plus later commits, without listing earlier blocks.
    """

    spark: SparkSession
    path: str
    schema: Schema

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> "CommitTable":
        """Open an existing table and infer its schema. Requires at least one commit."""
        table = cls(spark, path, {})
        snapshot, numbers = table._parts()
        if not snapshot and not numbers:
            raise FileNotFoundError(f"no commit at {path}")
        sample_dir = (
            table._commit_dir(numbers[-1]) if numbers else table._snapshot_dir(snapshot)
        )
        return replace(
            table, schema=dict(spark.read.parquet(sample_dir).drop("commit").dtypes)
        )

    def numbers(self) -> list[int]:
        """Return the numbers of the uncompacted commits."""
        return self._parts()[1]

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        snapshot, numbers = self._parts()
        return max(numbers, default=snapshot.through if snapshot else -1)

    def has(self, number: int) -> bool:
        if Folder(self.spark, self._commit_dir(number)).exists():
            return True
        return any(number <= snapshot.through for snapshot in self._snapshots())

    def commit(self, df: DataFrame, number: int | None = None) -> None:
        """Append `df` as commit `number` (default: the next), unless that commit already exists."""
        number = self.last_number() + 1 if number is None else number
        if not self.has(number):
            casts = [
                f"CAST(`{col}` AS {dtype}) AS `{col}`"
                for col, dtype in self.schema.items()
            ]
            self._write_whole(df.selectExpr(*casts), self._commit_dir(number))

    def read(self) -> DataFrame:
        """Return the rows of all commits."""
        return self.versions().drop("commit")

    def versions(self) -> DataFrame:
        """Return the rows of all commits, with the commit number in a `commit` column."""
        return self._rows_of(*self._parts())

    def newest(self) -> DataFrame:
        """Return the rows of the latest commit, for tables where each commit is a full refresh."""
        snapshot, numbers = self._parts()
        df = self._rows_of(None if numbers else snapshot, numbers[-1:])
        return df.filter(F.col("commit") >= (snapshot.through if snapshot else 0)).drop(
            "commit"
        )

    def latest(self, *keys: str) -> DataFrame:
        """Return the latest row per key. Keys must be non-null and unique within each commit.

        The first commit or the snapshot usually holds most of the data, so it is anti-joined
        against the updated keys rather than deduplicated.
        """
        snapshot, numbers = self._parts()
        if snapshot and snapshot.versions == _ALL_VERSIONS:
            return last_per_key(
                self._rows_of(snapshot, numbers), keys, ["commit"]
            ).drop("commit")
        base_commits, update_commits = (
            ([], numbers) if snapshot else (numbers[:1], numbers[1:])
        )
        df = self._rows_of(snapshot, base_commits)
        if update_commits:
            updates_df = last_per_key(
                self._rows_of(None, update_commits), keys, ["commit"]
            )
            df = df.join(updates_df, list(keys), "left_anti").unionByName(updates_df)
        return df.select(*self.schema)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream. Micro-batches contain whole commits and exclude snapshots.

        With `batch_bytes`, they contain whole files up to that size instead and may split a commit.
        """
        Folder(self.spark, self.path).create()
        reader = self.spark.readStream.schema(to_ddl(self.schema))
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def compact(
        self, keys: Sequence[str] = (), file_bytes: int = COMPACTED_FILE_BYTES
    ) -> None:
        """Compact the table into a few large files without interrupting its writer or streams.

        With `keys`, only the latest row per key is kept. The snapshot is published atomically,
        and only after it has been read back and validated against the source rows. The small
        files are retained for lagging streams; see `superseded`.
        """
        snapshot, numbers = self._parts()
        if not numbers:
            return
        source_df = self._rows_of(snapshot, numbers)
        source_dirs = self._folders_of(snapshot, numbers)
        total_bytes = sum(
            Folder(self.spark, path).size_in_bytes() for path in source_dirs
        )
        num_files = max(
            1, min(math.ceil(total_bytes / file_bytes), len(source_df.inputFiles()))
        )
        snapshot_df = last_per_key(source_df, keys, ["commit"]) if keys else source_df

        def validate(written_df: DataFrame) -> None:
            if _digest(written_df) != _digest(snapshot_df):
                raise RowMismatchError(f"compacting {self.path} would change its rows")

        new_snapshot = _Snapshot(
            numbers[-1], _LATEST_VERSIONS if keys else _ALL_VERSIONS
        )
        self._write_whole(
            snapshot_df.coalesce(num_files), self._snapshot_dir(new_snapshot), validate
        )

    def folders_before(self, number: int) -> list[str]:
        """Return the data directories for commits before `number`, which must be uncompacted."""
        snapshot, numbers = self._parts()
        return self._folders_of(snapshot, [n for n in numbers if n < number])

    def superseded(self) -> list[str]:
        """Return the directories that can be deleted once no stream still needs to read them."""
        *older, snapshot = self._snapshots() or [_Snapshot(-1, _ALL_VERSIONS)]
        first_in_use = (snapshot.through + 1) // _COMMITS_PER_BLOCK
        blocks = [
            block
            for block in self._numbered(self.path, "block")
            if block < first_in_use
        ]
        return [*map(self._snapshot_dir, older), *map(self._block_dir, blocks)]

    def _write_whole(
        self,
        df: DataFrame,
        target_dir: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        staging_dir = join_path(self.path, f"_writing-{uuid.uuid4().hex}")
        try:
            df.write.parquet(staging_dir)
            if validate:
                validate(self.spark.read.schema(df.schema).parquet(staging_dir))
            Folder(self.spark, staging_dir).rename_to(Folder(self.spark, target_dir))
        except Exception:
            Folder(self.spark, staging_dir).remove()
            raise

    def _block_dir(self, block: int) -> str:
        return join_path(self.path, f"block={block}")

    def _commit_dir(self, number: int) -> str:
        return join_path(
            self._block_dir(number // _COMMITS_PER_BLOCK), f"commit={number}"
        )

    def _snapshot_dir(self, snapshot: _Snapshot) -> str:
        return join_path(
            self.path, _SNAPSHOTS_DIR, f"{snapshot.through}-{snapshot.versions}"
        )

    def _folders_of(
        self, snapshot: _Snapshot | None, numbers: Sequence[int]
    ) -> list[str]:
        snapshot_dirs = [self._snapshot_dir(snapshot)] if snapshot else []
        return [*snapshot_dirs, *map(self._commit_dir, numbers)]

    def _numbered(self, path: str, partition_col: str) -> list[int]:
        parts = (name.partition("=") for name in Folder(self.spark, path).names())
        return sorted(int(number) for name, _, number in parts if name == partition_col)

    def _snapshots(self) -> list[_Snapshot]:
        names = Folder(self.spark, join_path(self.path, _SNAPSHOTS_DIR)).names()
        parts = (name.rpartition("-") for name in names)
        return sorted(
            _Snapshot(int(through), versions) for through, _, versions in parts
        )

    def _parts(self) -> tuple[_Snapshot | None, list[int]]:
        """Return the latest snapshot and the numbers of the commits after it."""
        snapshot = max(self._snapshots(), default=None)
        start = snapshot.through + 1 if snapshot else 0
        blocks = [
            n
            for n in self._numbered(self.path, "block")
            if n >= start // _COMMITS_PER_BLOCK
        ]
        numbers = (
            n
            for block in blocks
            for n in self._numbered(self._block_dir(block), "commit")
        )
        return snapshot, [number for number in numbers if number >= start]

    def _rows_of(self, snapshot: _Snapshot | None, numbers: Sequence[int]) -> DataFrame:
        schema = {**self.schema, "commit": "bigint"}

        def read_dirs(*paths: str, **options: str) -> DataFrame:
            reader = self.spark.read.schema(to_ddl(schema)).options(**options)
            return reader.parquet(*paths).select(*schema)

        if not numbers:
            return (
                read_dirs(self._snapshot_dir(snapshot))
                if snapshot
                else create_empty_df(self.spark, schema)
            )
        commits_df = read_dirs(*map(self._commit_dir, numbers), basePath=self.path)
        return (
            read_dirs(self._snapshot_dir(snapshot)).union(commits_df)
            if snapshot
            else commits_df
        )


@dataclass(frozen=True)
class DailyCommitTables:
    """One `CommitTable` per `day` partition, for a writer that reads its own earlier commits.

    The cost of reading or compacting a day is independent of the length of the history.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def commit(self, df: DataFrame, number: int) -> None:
        """Write each row to its day's table in a single pass that is safe to retry."""
        partition_cols = {
            "block": F.lit(number // _COMMITS_PER_BLOCK),
            "commit": F.lit(number),
        }
        output_df = df.select("day", *self.schema).withColumns(partition_cols)
        overwrite_partitions(output_df, self.path, ["day", *partition_cols])

    def compact_before(
        self, number: int, days: Collection[str], min_commits: int
    ) -> None:
        """Compact each day that has at least `min_commits` uncompacted commits.

        Days with a commit at or after `number` are skipped, since that commit may be retried.
        """
        for table in self._tables(days):
            uncompacted = table.numbers()
            if len(uncompacted) >= min_commits and uncompacted[-1] < number:
                table.compact()

    def read_before(self, number: int, days: Collection[str]) -> DataFrame:
        """Return the rows written to the given days by commits before `number`."""
        paths = [
            path
            for table in self._tables(days)
            for path in table.folders_before(number)
        ]
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _tables(self, days: Collection[str]) -> list[CommitTable]:
        paths = [join_path(self.path, f"day={day}") for day in days]
        return [CommitTable(self.spark, path, self.schema) for path in paths]
