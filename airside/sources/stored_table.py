"""A Parquet table with atomic, idempotent commits.

Plain Parquet directories offer neither guarantee: a failed job leaves partial output behind, and a
rerun duplicates it. Here each change is written to a new directory and then published by a small
commit file that also records the inputs it covers. The table state is snapshotted periodically, so
opening a table reads only a few files regardless of the length of its commit log::

    <table>/commit=<id>/<column>=<value>/*.parquet
    <table>/_commits/<number>.json
    <table>/_snapshots/<number>.json

Files are never overwritten, so readers keep a consistent view during writes for as long as
replaced directories are retained. A table supports one writer at a time.
"""

import json
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airside.sources.datasets import create_empty_dataframe, write_partitioned
from airside.sources.filesystem import Folder

SNAPSHOT_EVERY = 50
# Minimum number of similarly sized directories in a partition before ``compact`` merges them.
COMPACT_FROM = 8
KEEP_REPLACED_SECONDS = 24 * 3600

# Spark only replays a stream's last micro-batch, so only recent batch names need to be retained.
STREAM_BATCH_PREFIX = "batch-"
REMEMBERED_BATCHES = 100

# Placeholder partition name for unpartitioned tables.
_DEFAULT_PARTITION = ""


@dataclass
class _TableSnapshot:
    """Table state as of a commit: each partition's directories and each input's commit directory."""

    commits: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    inputs: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def apply(self, inputs, written, replaced, notes, merged=()) -> None:
        self.commits, self.notes = self.commits + 1, notes
        unmerged = {
            name: [f for f in dirs if f not in merged]
            for name, dirs in self.folders.items()
        }
        self.folders = {
            name: dirs
            for name, dirs in unmerged.items()
            if dirs and name not in replaced
        }
        for name, folder in written.items():
            self.folders.setdefault(name, []).append(folder)
        self.inputs |= dict.fromkeys(
            inputs, _get_commit_id(min(written.values(), default=""))
        )
        batches = [name for name in self.inputs if name.startswith(STREAM_BATCH_PREFIX)]
        for name in batches[:-REMEMBERED_BATCHES]:
            del self.inputs[name]


class StoredTable:
    """A table with a fixed schema, optionally partitioned by one non-null column.

    Partitions are identified by that column's value as a string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._log = Folder(spark, f"{path}/_commits")
        self._snapshots = Folder(spark, f"{path}/_snapshots")
        self._known: _TableSnapshot | None = None
        # Maps each directory written by this instance to the earliest time it may be deleted.
        self._own: dict[str, float] = {}

    def inputs(self) -> set[str]:
        """Return the names of the committed inputs."""
        return set(self._state().inputs)

    def notes(self) -> dict:
        """Return the metadata that the writer attached to the latest commit."""
        return self._state().notes

    def partitions(self) -> list[str]:
        return sorted(self._state().folders)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._read_folders(self._folders(partitions))

    def read_inputs(self, names: Iterable[str], others: bool = False) -> DataFrame:
        """Read the rows committed with the given inputs, or all other rows if ``others`` is set.

        Rows can only be traced to their inputs until they are compacted.
        """
        commit_ids = set(map(self._state().inputs.get, names))
        selected = [
            folder
            for folder in self._folders()
            if (_get_commit_id(folder) in commit_ids) != others
        ]
        return self._read_folders(selected)

    def append(self, rows: DataFrame, *inputs: str, notes: dict | None = None) -> None:
        """Append ``rows``, unless the named inputs have already been committed."""
        self.replace([], rows, *inputs, notes=notes)

    def replace(
        self,
        partitions: Iterable[str],
        rows: DataFrame,
        *inputs: str,
        notes: dict | None = None,
    ) -> None:
        """Atomically drop the given partitions and append ``rows``, at most once per input."""
        if not self._has_taken(inputs):
            self._commit(
                rows, inputs=inputs, replaced=sorted(partitions), notes=notes or {}
            )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *inputs: str,
    ) -> None:
        """Rewrite only the partitions affected by ``changes`` as ``merge_fn(existing, changes)``."""
        if not self._has_taken(inputs):
            affected_partitions = self._stored_partitions_of(changes)
            self.replace(
                affected_partitions,
                merge_fn(self.read(affected_partitions), changes),
                *inputs,
            )

    def compact(self, compact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the newest directories of each fragmented partition as ``compact_fn(rows)``.

        Compaction is size-tiered: it starts at the oldest directory that is at most twice the
        combined size of all newer ones. Small appends therefore never trigger a rewrite of a large
        partition, and each row is rewritten only a few times.
        """
        candidates = [
            dirs for dirs in self._state().folders.values() if len(dirs) >= COMPACT_FROM
        ]
        merged = []
        for folders in candidates:
            sizes = [self._folder(name).size() for name in folders]
            start_indices = range(len(folders) - COMPACT_FROM + 1)
            eligible_starts = (
                i for i in start_indices if sizes[i] <= 2 * sum(sizes[i + 1 :])
            )
            merged += folders[next(eligible_starts, len(folders)) :]
        if merged:
            rows = compact_fn(self._read_folders(merged))
            self._commit(
                rows, inputs=[], replaced=[], notes=self.notes(), merged=merged
            )

    def _state(self) -> _TableSnapshot:
        if self._known is None:
            latest = self._snapshots.entries()[-1:] if self._snapshots.exists() else []
            snapshot_data = (
                json.loads(self._snapshots.read_text(*latest)) if latest else {}
            )
            self._known = _TableSnapshot(**snapshot_data)
        while self._log.holds(name := _format_log_file_name(self._known.commits)):
            self._known.apply(**json.loads(self._log.read_text(name)))
        return self._known

    def _commit(self, rows: DataFrame, **commit) -> None:
        written = self._write(rows.select(self.schema.names).to(self.schema))
        commit_json = json.dumps(commit | {"written": written})
        self._log.publish_text(
            _format_log_file_name(self._state().commits), commit_json
        )
        state = self._state()
        if state.commits % SNAPSHOT_EVERY == 0:
            self._snapshots.publish_text(
                _format_log_file_name(state.commits), json.dumps(asdict(state))
            )
        self._own |= dict.fromkeys(written.values(), float("inf"))
        self._expire()

    def _expire(self) -> None:
        """Delete replaced directories past their retention period, if this instance wrote them."""
        now = time.monotonic()
        for name in self._own.keys() - set(self._folders()):
            self._own[name] = min(self._own[name], now + KEEP_REPLACED_SECONDS)
            if self._own[name] <= now:
                self._folder(name).delete()
                del self._own[name]

    def _has_taken(self, inputs: tuple[str, ...]) -> bool:
        committed = self.inputs().intersection(inputs)
        if committed and committed != set(inputs):
            raise ValueError(
                f"{self.path} already holds some of these inputs: {sorted(committed)}"
            )
        return bool(committed)

    def _stored_partitions_of(self, rows: DataFrame) -> list[str]:
        existing_partitions = self.partitions()
        if not existing_partitions or not self.partition_by:
            return existing_partitions
        values = rows.select(col(self.partition_by).cast("string")).distinct().collect()
        return sorted({value for (value,) in values}.intersection(existing_partitions))

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write a new commit directory and return each partition's path relative to the table."""
        commit_dir = f"commit={uuid.uuid4().hex}"
        self._write_files(rows, f"{self.path}/{commit_dir}")
        if not self.partition_by:
            return {_DEFAULT_PARTITION: commit_dir}
        entries = self._folder(commit_dir).entries()
        return {
            unquote(entry.partition("=")[2]): f"{commit_dir}/{entry}"
            for entry in entries
        }

    def _write_files(self, rows: DataFrame, path: str) -> None:
        write_partitioned(rows, path, self.partition_by)

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        folders_by_partition = self._state().folders
        selected = folders_by_partition if partitions is None else partitions
        return [
            folder for name in selected for folder in folders_by_partition.get(name, [])
        ]

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self.spark, self.schema)
        return self._read_files([f"{self.path}/{folder}" for folder in folders])

    def _read_files(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)


def _get_commit_id(folder: str) -> str:
    return folder.partition("/")[0]


def _format_log_file_name(version: int) -> str:
    return f"{version:012d}.json"
