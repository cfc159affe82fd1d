"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory and becomes visible only once its commit marker exists. Readers
never see a partial write, and an interrupted writer leaves the table unchanged. Nothing is renamed
or overwritten, so this is also safe on object stores. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from postbag.sources import files

_COMPACTION_FAN_IN = 8

# Directories and markers created by this application. Only these are eligible for deletion.
_made_here: set[str] = set()


class _Segment(NamedTuple):
    """A directory holding the combined result of writes `first` through `last`."""

    first: int
    last: int
    token: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.last:08d}-{self.token}-{self.label}"


class VersionedTable:
    """A table in which each write is a full snapshot. Versions are numbered from 0.

    The schema is required only to read an empty partitioned version.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_parts())

    def versions(self) -> list[int]:
        """Return the readable version numbers, oldest first."""
        oldest = self._oldest_kept()
        return sorted(
            {segment.last for segment in self._all_parts() if segment.last >= oldest}
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest or given version. The result is valid until that version expires."""
        return self._load(self._live_parts(version))

    def replace(
        self,
        data: DataFrame | DataFrameWriter,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Commit a new snapshot and return a DataFrame that reads it.

        Pass a DataFrameWriter to control the file layout. `check` validates the written data
        before the commit and can raise to abort it.
        """
        segment = self._write(data, 0, _next_version(self._live_parts()), "full")
        written_df = self._load([segment])
        if check:
            check(written_df)
        self._publish(segment)
        return written_df

    def retire(self, keep: int) -> list[str]:
        """Expire all but the latest `keep` versions and delete unreferenced files.

        Only paths created by this application are deleted. Orphaned paths from earlier ones are
        returned for the directory's owner to clean up. If interrupted, call again to finish.
        """
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        retained_versions = self.versions()[-keep:]
        if retained_versions and retained_versions[0] > self._oldest_kept():
            self._detach(retained_versions[0])
            self._touch(f"_retired_below_{retained_versions[0]:08d}")
        for path in self.leftovers():
            if path in _made_here:
                fs, hadoop_path = files.get_fs_and_path(self._spark, path)
                fs.delete(hadoop_path, True)
                _made_here.remove(path)
        return self.leftovers()

    def retire_now_and_then(self, batch_id: int, keep: int = 1) -> None:
        """Expire old versions every 64 micro-batches so commit markers do not accumulate."""
        if (batch_id + 1) % _COMPACTION_FAN_IN**2 == 0:
            self.retire(keep)

    def leftovers(self) -> list[str]:
        """List paths that no readable version references: markers first, then directories."""
        segments = self._all_parts()
        referenced = {
            segment.name
            for version in self.versions()
            for segment in _find_covering_segments(segments, version)
        }
        referenced.add(f"_retired_below_{self._oldest_kept():08d}")
        return [
            f"{self._path}/{prefix}{name}"
            for prefix, pattern in (("_commits/", "[0-9_]*"), ("", "[0-9]*-[0-9]*-*-*"))
            for name in self._names(prefix + pattern)
            if name not in referenced
        ]

    def _detach(self, version: int) -> None:
        """Make a version independent of earlier ones. This is a no-op for full snapshots."""

    def _oldest_kept(self) -> int:
        markers = self._names("_commits/_retired_below_*")
        return max((int(name.rpartition("_")[2]) for name in markers), default=0)

    def _names(self, pattern: str) -> list[str]:
        paths = files.glob_paths(self._spark, f"{self._path}/{pattern}")
        return [path.rpartition("/")[2] for path in paths]

    def _all_parts(self) -> list[_Segment]:
        fields = (name.split("-") for name in self._names("_commits/[0-9]*"))
        return [_Segment(int(first), int(last), *rest) for first, last, *rest in fields]

    def _live_parts(self, version: int | None = None) -> list[_Segment]:
        if version is not None and version not in self.versions():
            raise FileNotFoundError(
                f"version {version} of {self._path} is retired or unwritten"
            )
        return _find_covering_segments(self._all_parts(), version)

    def _write(
        self, data: DataFrame | DataFrameWriter, first: int, last: int, label: str
    ) -> _Segment:
        if isinstance(data, DataFrame):
            self._schema, data = data.schema, data.write
        segment = _Segment(first, last, uuid.uuid4().hex[:12], label)
        _made_here.add(f"{self._path}/{segment.name}")
        data.parquet(f"{self._path}/{segment.name}")
        return segment

    def _publish(self, segment: _Segment) -> None:
        self._touch(segment.name)

    def _touch(self, marker: str) -> None:
        files.touch(self._spark, f"{self._path}/_commits/{marker}")
        _made_here.add(f"{self._path}/_commits/{marker}")

    def _load(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            raise FileNotFoundError(f"no complete version in {self._path}")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*(f"{self._path}/{segment.name}" for segment in segments))


class MergedTable(VersionedTable):
    """A merge-on-read table that applies batches of updates without a full rewrite.

    `merge_fn` reduces rows to one per key, for example by taking the latest row or summing. It
    must be associative: merging partial results must equal merging all rows at once. Each batch
    is written as a delta segment and merged at read time. Tiered compaction combines the last 8
    batches every 8th batch, the last 64 every 64th, and so on, which limits both read and write
    amplification.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self._fold = merge_fn

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest or given version, merged to one row per key."""
        segments = self._live_parts(version)
        return (
            self._fold(self._load(segments))
            if len(segments) > 1
            else self._load(segments)
        )

    def unfolded(self) -> DataFrame:
        """Read unmerged rows, including superseded ones, so callers can filter before merging."""
        return super().read()

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of updates and run compaction if it is due."""
        segments = self._live_parts()
        version = _next_version(segments)
        new_segment = self._write(
            self._fold(updates_df), version, version, f"batch{batch_id}"
        )
        self._publish(new_segment)
        to_compact = [
            s for s in segments if s.first > version - _num_writes_to_compact(version)
        ]
        self._fold_parts([*to_compact, new_segment])

    def ends_with(self, batch_id: int) -> bool:
        """Return whether `batch_id` is the most recently merged micro-batch."""
        return any(
            segment.label == f"batch{batch_id}" for segment in self._live_parts()[-1:]
        )

    def compact(self) -> None:
        """Compact the table into a single segment that can be read without a shuffle."""
        self._fold_parts(self._live_parts())

    def _detach(self, version: int) -> None:
        self._fold_parts(self._live_parts(version))

    def _fold_parts(self, segments: list[_Segment]) -> None:
        if len(segments) > 1:
            merged_df = self._fold(self._load(segments))
            self._publish(
                self._write(
                    merged_df, segments[0].first, segments[-1].last, segments[-1].label
                )
            )


def _find_covering_segments(
    segments: list[_Segment], version: int | None
) -> list[_Segment]:
    """Return the fewest segments covering each write up to `version` exactly once, oldest first."""
    covering: list[_Segment] = []
    for segment in sorted(segments, key=lambda s: (-s.last, s.first, s.token)):
        if (
            segment.last < covering[-1].first
            if covering
            else version in (None, segment.last)
        ):
            covering.append(segment)
    return covering[::-1]


def _next_version(live_segments: list[_Segment]) -> int:
    return live_segments[-1].last + 1 if live_segments else 0


def _num_writes_to_compact(version: int) -> int:
    """Return the highest power of the compaction fan-in that divides `version`."""
    num_writes = 1
    while version and version % (num_writes * _COMPACTION_FAN_IN) == 0:
        num_writes *= _COMPACTION_FAN_IN
    return num_writes
