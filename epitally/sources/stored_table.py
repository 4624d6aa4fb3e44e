"""A merge-on-read Parquet table with one row per key and atomic batch upserts.

Each batch writes only its own rows to a new folder, then commits a small JSON manifest listing the
table's current folders, so a job can safely stop at any time. Reads select the latest row per key
across those folders. As folders accumulate, the small recent ones are compacted, so each row is
rewritten only a few times.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.operators.ranking import get_latest_per_key
from epitally.storage import (
    FreshFolder,
    join_path,
    exists,
    list_names,
    read_json,
    write_json,
)

MAX_LOOSE_FOLDERS = 8

_WRITTEN, _DELETED = "_written", "_deleted"
_VERSIONS = "_versions"
_REMEMBERED_BATCHES = 10_000


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    bytes_by_folder: dict[str, int] = field(default_factory=dict)
    batches: Sequence[str] = ()


class StoredTable:
    """A versioned table that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._known = _Version()
        self._written: list[FreshFolder] = []

    def exists(self) -> bool:
        return self._latest().number > 0

    def has_batch(self, batch: str) -> bool:
        return batch in self._latest().batches

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the latest committed version. Filters on key columns are pushed down to the scan.

        If given, ``within`` holds a subset of the key columns and limits the result to matching rows.
        """
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been stored in {self._root}")
        version = self._known
        rows = self._newest(version, list(version.bytes_by_folder), within)
        return rows.where(~F.col(_DELETED)).drop(_WRITTEN, _DELETED)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        batch: str | None = None,
        deleting: Column | bool = False,
    ) -> DataFrame:
        """Upsert rows, which must be unique by ``keys``, and return them as written.

        A row replaces the existing row with the same key unless that row is greater in the ``order``
        columns. Rows matching ``deleting`` are written as tombstones that delete the key. The
        ``batch`` ID, if given, is recorded in the commit.
        """
        old_version = self._latest()
        batches = [*old_version.batches, *filter(None, [batch])][-_REMEMBERED_BATCHES:]
        versioned_rows = rows.withColumns(
            {_WRITTEN: F.lit(old_version.number + 1), _DELETED: F.lit(deleting)}
        )
        new_version = _Version(
            old_version.number + 1,
            versioned_rows.schema.jsonValue(),
            keys,
            order,
            {},
            batches,
        )

        to_compact = _select_folders_to_compact(old_version.bytes_by_folder)
        folder_sizes = {
            name: size
            for name, size in old_version.bytes_by_folder.items()
            if name not in to_compact
        }
        if to_compact:
            folder_sizes |= self._write(
                self._newest(old_version, to_compact), new_version
            )
        new_folder_sizes = self._write(versioned_rows, new_version)

        new_version = replace(
            new_version, bytes_by_folder=folder_sizes | new_folder_sizes
        )
        write_json(
            self._spark, self._version_file(new_version.number), asdict(new_version)
        )
        self._known = new_version
        self._remove_own_folders_unused_by(old_version, new_version)
        return self._newest(new_version, list(new_folder_sizes)).drop(
            _WRITTEN, _DELETED
        )

    def _write(self, rows: DataFrame, version: _Version) -> dict[str, int]:
        folder = FreshFolder(self._spark, self._root, f"v{version.number}")
        self._written.append(folder)
        rows.sortWithinPartitions(*version.keys).write.parquet(
            folder.path, mode="append"
        )
        return {folder.name: folder.size()}

    def _newest(
        self, version: _Version, folders: Sequence[str], within: DataFrame | None = None
    ) -> DataFrame:
        paths = [join_path(self._root, name) for name in folders]
        rows = self._spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )
        if within is not None:
            filter_keys = within.toDF(*(f"_wanted_{key}" for key in within.columns))
            join_conditions = list(
                map(F.equal_null, within.columns, filter_keys.columns)
            )
            rows = rows.join(filter_keys, join_conditions, "left_semi")
        return (
            rows
            if len(paths) == 1
            else get_latest_per_key(rows, version.keys, [*version.order, _WRITTEN])
        )

    def _version_file(self, version_number: int) -> str:
        return join_path(self._root, _VERSIONS, f"{version_number:012d}.json")

    def _latest(self) -> _Version:
        """Return the latest version. Manifests accumulate, so list them only if the cache may be stale."""
        cached_number = self._known.number
        if not cached_number or exists(
            self._spark, self._version_file(cached_number + 1)
        ):
            folder = join_path(self._root, _VERSIONS)
            if manifests := [
                name for name in list_names(self._spark, folder) if name[0].isdigit()
            ]:
                self._known = _Version(
                    **read_json(self._spark, join_path(folder, manifests[-1]))
                )
        return self._known

    def _remove_own_folders_unused_by(self, *versions: _Version) -> None:
        """Delete folders written by this instance that none of ``versions`` references.

        The previous version is retained because a reader may still be using it.
        """
        referenced = {name for version in versions for name in version.bytes_by_folder}
        for folder in self._written:
            if folder.name not in referenced:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.name in referenced
        ]


def _select_folders_to_compact(bytes_by_folder: dict[str, int]) -> list[str]:
    """Select folders to compact once there are more than ``MAX_LOOSE_FOLDERS``.

    Return the oldest folder that is no larger than all newer ones combined, plus those newer ones.
    """
    names = list(bytes_by_folder)
    sizes = list(bytes_by_folder.values())
    if len(names) > MAX_LOOSE_FOLDERS:
        for index, size in enumerate(sizes):
            if size <= sum(sizes[index + 1 :]):
                return names[index:]
    return []
