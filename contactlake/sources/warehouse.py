"""A warehouse of named Parquet tables with atomic multi-table commits.

Parquet has no atomic overwrite or `MERGE`, so every write goes to a new folder under `data/`. A small JSON manifest
under `commits/`, published last, lists the folders that make up each table. A failed job leaves only unreferenced
folders behind, and a job can safely read the table it is replacing.

Keyed changes are stored as patches and applied at read time (merge-on-read), so the cost of a batch scales with its
changes rather than the table size. `Transaction.compact` merges the patches into the base data. Only one writer is
supported at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from contactlake.operators import changes
from contactlake.operators.joins import select_by_key, select_by_position
from contactlake.session import run_concurrently
from contactlake.sources import files

# A table's patches are compacted into one when their count exceeds this limit.
_MAX_PATCHES = 32
# Number of appended folders in one generation that are compacted into a single folder of the next.
_APPENDS_PER_GENERATION = 8
# Sorted tables use small Parquet pages, since a page is the smallest unit a lookup can read.
_SORTED_PAGE_ROWS = 1024
# Up to this size, shuffling full rows is cheaper than scanning them twice.
_SMALL_SIZE_BYTES = 4 << 20
# Broadcasting the positions of this many rows takes about 30 MB.
_MAX_MARKED_ROWS = 200_000_000


class TableLayout(NamedTuple):
    """A table's sort order for lookups. Writes sort by `sort_by`, unless `in_runs` marks the rows as presorted runs."""

    sort_by: str | None = None
    in_runs: bool = False


@dataclass
class TableEntry:
    """A table's manifest entry. Folder paths are relative to the warehouse root."""

    schema: dict
    folders: list[str]
    layout: Sequence[str | None] = TableLayout()
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    folded_versions: list[str] = field(default_factory=list)
    patch_number: int = 0
    appends: int = 0


class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    def __init__(
        self, spark: SparkSession, root: str, number: int, manifest: Mapping[str, dict]
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.entries = {name: TableEntry(**entry) for name, entry in manifest.items()}

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def read(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Read a table with its patches applied. Raises KeyError if the table does not exist.

        `predicate` is pushed down, so rows it filters out are never compared with the patches.
        """
        if name not in self:
            raise KeyError(f"no table {name!r} in {self.root}")
        entry = self.entries[name]
        base_df = _apply_filter(
            self._scan(entry.folders, StructType.fromJson(entry.schema)), predicate
        )
        if not entry.patches:
            return base_df
        changed_keys_df = changes.unpack_patch(
            self._scan_patches(entry), entry.key
        ).keys
        added_df = _apply_filter(
            changes.unpack_patch(self._patch(entry), entry.key).rows, predicate
        )
        return changes.apply_patch(
            base_df, changed_keys_df, added_df, self._selector(entry, entry.folders)
        )

    def read_keys(
        self, name: str, keys_df: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Like `read`, but return only rows whose merge key is in `keys_df`. Key comparison is null-safe."""
        entry = self.entries[name]
        base_df = _apply_filter(
            self._scan(entry.folders, StructType.fromJson(entry.schema)), predicate
        )
        if not entry.patches:
            return self._selector(entry, entry.folders)(base_df, keys_df, "semi")
        patches_df = self._scan_patches(entry)
        unpatched_keys_df = select_by_key(
            keys_df, changes.unpack_patch(patches_df, entry.key).keys, "anti"
        )
        if len(entry.patches) > 1:
            keys_df = select_by_key(
                changes.get_key_versions(patches_df, entry.key).drop(changes.CLEARS),
                keys_df,
                "semi",
            )
        patched_df = self._selector(entry, entry.patches)(
            _apply_filter(patches_df.filter(changes.ADDS), predicate), keys_df, "semi"
        )
        unpatched_df = self._selector(entry, entry.folders)(
            base_df, unpatched_keys_df, "semi"
        )
        return unpatched_df.unionByName(
            changes.unpack_patch(patched_df, entry.key).rows
        )

    def read_all(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables, or all tables by default."""
        return {
            name: self.read(name) for name in (self.entries if names is None else names)
        }

    def folders(self) -> set[str]:
        """Return all folders referenced by this snapshot."""
        entries = self.entries.values()
        return {
            folder
            for entry in entries
            for folder in entry.folders + entry.patches + entry.folded_versions
        }

    def _patch(self, entry: TableEntry) -> DataFrame:
        """Combine a table's patches into one, keeping the latest version of each key."""
        patches_df = self._scan_patches(entry)
        if len(entry.patches) == 1:
            return patches_df
        return changes.keep_latest_versions(
            patches_df, entry.key, self._selector(entry, entry.patches)
        )

    def _selector(self, entry: TableEntry, folders: Sequence[str]) -> changes.Selector:
        """Choose a strategy for selecting rows by key. Sorted tables serve lookups and need filter pushdown to every scan."""
        size_bytes = sum(
            files.total_size(self.spark, f"{self.root}/{folder}") for folder in folders
        )
        if size_bytes <= _SMALL_SIZE_BYTES or TableLayout(*entry.layout).sort_by:
            return select_by_key
        row_count = self._scan(folders, StructType.fromJson(entry.schema)).count()
        return select_by_position if row_count <= _MAX_MARKED_ROWS else select_by_key

    def _scan_patches(self, entry: TableEntry) -> DataFrame:
        return self._scan(
            entry.patches, changes.build_patch_schema(StructType.fromJson(entry.schema))
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(files.escape_glob(f"{self.root}/{folder}") for folder in folders)
        )


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until committed."""

    def __init__(
        self, start: Snapshot, written_folders: dict[str, files.ManagedFolder]
    ):
        super().__init__(start.spark, start.root, start.number, {})
        self.entries = start.entries
        self._written = written_folders

    def replace(
        self, name: str, rows: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Create a table, or replace its schema, layout and rows."""
        self.entries[name] = TableEntry(
            rows.schema.jsonValue(), [self._write(name, rows, *layout)], layout
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace multiple tables, writing them concurrently."""
        run_concurrently(
            self.spark, (partial(self.replace, name, df) for name, df in tables.items())
        )

    def build_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Like `replace_all`, but also build the DataFrames concurrently, for builders that trigger Spark jobs."""

        def build_table(name: str) -> None:
            self.replace(name, builders[name]())

        run_concurrently(self.spark, (partial(build_table, name) for name in builders))

    def route(
        self, rows: DataFrame, target_table: Column, schemas: Mapping[str, StructType]
    ) -> None:
        """Replace multiple tables in one partitioned write, routing each row to the table named by `target_table`."""
        folder = f"data/routed/{uuid.uuid4().hex}"
        rows.withColumn("_table", target_table).write.partitionBy("_table").parquet(
            f"{self.root}/{folder}"
        )
        for name, schema in schemas.items():
            partition_folder = f"{folder}/_table={name}"
            has_rows = files.exists(self.spark, f"{self.root}/{partition_folder}")
            self.entries[name] = TableEntry(
                schema.jsonValue(), [partition_folder] if has_rows else []
            )

    def append(self, name: str, rows: DataFrame, sort_by: str | None = None) -> None:
        """Append rows to a table that has no merge key, creating it if needed.

        Tiered compaction means that `n` appends leave O(log n) folders and rewrite each row O(log n) times.
        """
        entry = self.entries.setdefault(
            name, TableEntry(rows.schema.jsonValue(), [], TableLayout(sort_by))
        )
        if entry.key:
            raise ValueError(
                f"{name} is changed by key {entry.key}; it cannot be appended to"
            )
        entry.folders.append(self._write(name, rows, sort_by))
        generation_appends = entry.appends = entry.appends + 1
        while generation_appends % _APPENDS_PER_GENERATION == 0:
            generation_df = self._scan(
                entry.folders[-_APPENDS_PER_GENERATION:], rows.schema
            )
            entry.folders[-_APPENDS_PER_GENERATION:] = [
                self._write(name, generation_df, sort_by)
            ]
            generation_appends //= _APPENDS_PER_GENERATION

    def merge(
        self, name: str, feed_df: DataFrame, key: Sequence[str]
    ) -> changes.Replacement:
        """Merge a change feed batch. The latest change per key wins, even with out-of-order or duplicate batches.

        Returns the changes that took effect, computed from the patches without reading the base data.
        """
        entry = self._start_patch(name, key)
        self._add_patch(
            name,
            changes.build_patch_from_feed(
                feed_df, key, StructType.fromJson(entry.schema), entry.patch_number
            ),
        )
        return changes.unpack_patch(
            changes.filter_by_patch_number(self._patch(entry), entry.patch_number), key
        )

    def upsert(
        self, name: str, replacement: changes.Replacement, as_of: datetime
    ) -> changes.Replacement:
        """Like `merge`, for a snapshot of some keys' rows. It overrides changes made up to `as_of`, but not later ones."""
        entry = self._start_patch(name, replacement.keys.columns)
        self._add_patch(
            name, changes.build_patch_from_rows(*replacement, entry.patch_number, as_of)
        )
        return changes.unpack_patch(
            changes.filter_by_patch_number(self._patch(entry), entry.patch_number),
            entry.key,
        )

    def replace_keys(self, name: str, keys_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Overwrite a derived table's rows for the distinct keys in `keys_df` with `rows`, and return the stored rows."""
        entry = self._start_patch(name, keys_df.columns)
        patch_df = self._add_patch(
            name,
            changes.build_patch_from_rows(
                keys_df, rows, entry.patch_number, as_of=None
            ),
        )
        return changes.unpack_patch(patch_df, entry.key).rows

    def compact(self, name: str) -> None:
        """Compact a table into one folder. Key versions are retained so that stale, late-arriving changes are ignored."""
        entry, df = self.entries[name], self.read(name)
        if entry.patches or len(entry.folders) > 1:
            entry.folders, entry.appends = [
                self._write(name, df, TableLayout(*entry.layout).sort_by)
            ], 0
        if entry.patches:
            patches_df = self._scan(
                entry.patches + entry.folded_versions,
                changes.build_patch_schema(df.schema),
            )
            entry.folded_versions, entry.patches = [
                self._write(name, changes.get_key_versions(patches_df, entry.key))
            ], []

    def drop(self, *names: str) -> None:
        """Remove tables from the manifest, ignoring any that do not exist."""
        for name in names:
            self.entries.pop(name, None)

    def adopt(self, staged_snapshot: Snapshot) -> None:
        """Promote the tables from another branch of this warehouse without copying their data."""
        self.entries.update(staged_snapshot.entries)

    def _start_patch(self, name: str, key: Sequence[str]) -> TableEntry:
        entry = self.entries[name]
        if entry.key and entry.key != list(key):
            raise ValueError(f"{name} is changed by key {entry.key}, not {list(key)}")
        entry.key = list(key)
        entry.patch_number += 1
        return entry

    def _add_patch(self, name: str, patch_df: DataFrame) -> DataFrame:
        entry = self.entries[name]
        if entry.folded_versions:
            patch_df = changes.filter_newer_than(
                patch_df, self._scan(entry.folded_versions, patch_df.schema), entry.key
            )
        sort_by = TableLayout(*entry.layout).sort_by
        folder = self._write(name, patch_df, *entry.layout)
        entry.patches.append(folder)
        if len(entry.patches) > _MAX_PATCHES:
            entry.patches = [self._write(name, self._patch(entry), sort_by)]
        return self._scan([folder], patch_df.schema)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        sort_by: str | None = None,
        in_runs: bool = False,
    ) -> str:
        """Write rows to a new folder and return its path relative to the warehouse root."""
        target = files.ManagedFolder(self.spark, f"{self.root}/data/{name}")
        # Zstandard output is a third smaller than Snappy's, but its per-page overhead is high for a sorted table's small pages.
        options = (
            {}
            if sort_by
            else {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
        )
        if sort_by:
            rows = rows if in_runs else rows.sortWithinPartitions(sort_by)
            options["parquet.page.row.count.limit"] = _SORTED_PAGE_ROWS
        if in_runs:
            # These options make Parquet use delta encoding.
            options |= {
                "parquet.writer.version": "v2",
                "parquet.enable.dictionary": False,
            }
        rows.write.options(**options).parquet(target.path)
        folder = target.path.removeprefix(f"{self.root}/")
        self._written[folder] = target
        return folder


class Warehouse:
    """The tables under a root folder. Each branch has its own commit log, for staging changes before publishing them."""

    def __init__(self, spark: SparkSession, root: str, branch: str = "main"):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/commits/{branch}"
        self._written: dict[str, files.ManagedFolder] = {}

    def branch(self, name: str) -> "Warehouse":
        """Return a branch that shares the data folder but has its own, initially empty, commit log."""
        return Warehouse(self.spark, self.root, name)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.root, *self._newest_commit())

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes unless it raises. Raises FileExistsError if another writer committed first."""
        transaction = Transaction(self.snapshot(), self._written)
        yield transaction
        manifest = {name: asdict(entry) for name, entry in transaction.entries.items()}
        files.publish_text(
            self.spark,
            self._manifest_path(transaction.number + 1),
            json.dumps(manifest),
        )

    def free_superseded(self) -> set[str]:
        """Delete and return the folders written by this instance that the latest commit does not reference.

        Older snapshots may become unreadable. Do not call with an open transaction. Other runs' folders are not touched.
        """
        unreferenced_folders = self._written.keys() - self.snapshot().folders()
        for folder in unreferenced_folders:
            self._written.pop(folder).remove()
        return unreferenced_folders

    def _newest_commit(self) -> tuple[int, dict]:
        """Return the latest commit number and manifest. Numbers are contiguous, so binary search avoids listing the log."""
        low, high = 0, 1
        while files.exists(self.spark, self._manifest_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low, (
            json.loads(files.read_text(self.spark, self._manifest_path(low)))
            if low
            else {}
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self._commits}/{number:010d}.json"


def _apply_filter(rows: DataFrame, predicate: Column | None) -> DataFrame:
    return rows if predicate is None else rows.filter(predicate)
