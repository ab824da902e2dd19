"""A Parquet-backed table with upserts by key, for results that are corrected incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.filesystem import SUCCESS_MARKER_OPTIONS, FilePath
from hustings.operators.ranking import last_row_per_key

_CHANGES = "changes"
_SNAPSHOTS = "snapshots"
_REVISION = "revision"

CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of numbered Parquet revisions that resolves to the latest row per key.

    A merge writes only the changed rows, regardless of table size, and leaves earlier revisions
    untouched. A revision becomes visible once committed, so an interrupted merge has no effect
    and can be retried. Keys must be non-null, and only one application may write at a time.

    If ``combine`` is set, a key's current row is aggregated from all its merged rows instead. The
    function must return one row per key with the same columns, and give the same result whether
    applied to all rows at once or incrementally. Writers and readers must use the same function.
    """

    folder: FilePath
    keys: Sequence[str]
    schema: StructType
    combine: CombineFn | None = None

    def latest_revision(self) -> int | None:
        """Return the latest committed revision number, or ``None`` if there is none."""
        return max(
            self._committed(_CHANGES) + self._committed(_SNAPSHOTS), default=None
        )

    def merge(self, changes: DataFrame, revision: int | None = None) -> DataFrame:
        """Upsert ``changes`` and return the rows as written.

        The input must have at most one row per key unless ``combine`` is set. Streaming jobs pass
        the batch ID as ``revision``, so that a replayed batch overwrites its earlier attempt.
        """
        if revision is None:
            latest = self.latest_revision()
            revision = 0 if latest is None else latest + 1
        self._write(
            self.combine(changes) if self.combine else changes, _CHANGES, revision
        )
        return self._read(_CHANGES, [revision]).drop(_REVISION)

    def read(self) -> DataFrame:
        """Return the current row for each key.

        The base revision, the oldest and largest, is re-aggregated only if ``combine`` is set.
        """
        subdir = _SNAPSHOTS
        base_revision = max(self._committed(_SNAPSHOTS), default=None)
        if base_revision is None:
            subdir = _CHANGES
            base_revision = min(self._committed(_CHANGES), default=None)
        if base_revision is None:
            return self._read(_CHANGES, []).drop(_REVISION)
        base_df = self._read(subdir, [base_revision]).drop(_REVISION)
        newer_revisions = self._committed(_CHANGES, after=base_revision)
        if not newer_revisions:
            return base_df
        if self.combine:
            revisions_df = self._scan(
                self._paths(subdir, [base_revision])
                + self._paths(_CHANGES, newer_revisions)
            )
            return self.combine(revisions_df.drop(_REVISION))
        changes = self._read(_CHANGES, newer_revisions)
        unchanged_df = base_df.join(
            changes.select(*self.keys), list(self.keys), "left_anti"
        )
        latest_df = last_row_per_key(changes, self.keys, _REVISION).drop(_REVISION)
        return unchanged_df.unionByName(latest_df).select(*self.schema.names)

    def keys_changed_after(self, revision: int) -> DataFrame:
        """Return the keys upserted after ``revision``, with one row per key per merge."""
        return self._read(_CHANGES, self._committed(_CHANGES, after=revision)).select(
            *self.keys
        )

    def compact(self) -> None:
        """Write the current rows as a snapshot, so that reads skip all earlier revisions."""
        latest = self.latest_revision()
        if latest is not None and latest not in self._committed(_SNAPSHOTS):
            self._write(self.read(), _SNAPSHOTS, latest)

    def _committed(self, subdir: str, after: int = -1) -> list[int]:
        paths = (self.folder / subdir).children()
        paths_by_revision = {
            int(path.name): path for path in paths if path.name.isdigit()
        }
        return [
            n
            for n, path in paths_by_revision.items()
            if n > after and path.is_committed()
        ]

    def _write(self, df: DataFrame, subdir: str, revision: int) -> None:
        with_revision = df.withColumn(_REVISION, F.lit(revision).cast("bigint"))
        path = self.folder / subdir / str(revision)
        with_revision.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            str(path), mode="overwrite"
        )

    def _read(self, subdir: str, revisions: Sequence[int]) -> DataFrame:
        return self._scan(self._paths(subdir, revisions))

    def _paths(self, subdir: str, revisions: Sequence[int]) -> list[str]:
        return [str(self.folder / subdir / str(revision)) for revision in revisions]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add(_REVISION, "long")
        return self.folder.spark.read.schema(schema).parquet(*paths)
