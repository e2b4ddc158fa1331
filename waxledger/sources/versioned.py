"""A merge-on-read Parquet table that supports upserts without modifying files that readers may be using."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waxledger.sources.files import HadoopFileClient, join_path
from waxledger.sources.parquet import MANIFEST_FILE, read_table, write_table

# Compact into a new snapshot after this many change sets, to bound the cost of a read.
MAX_PENDING_CHANGES = 16

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _Commit(NamedTuple):
    version: int
    kind: str


class VersionedTable:
    """A keyed table stored as a folder of versioned snapshots and change sets.

    An update writes only the changed rows, to a new folder that becomes visible once committed. An
    interrupted update leaves the previous version readable, and committing a version is idempotent.
    A change replaces all rows with its key, using null-safe matching. Only one writer is allowed at a
    time. Old versions are retained; anything before the latest snapshot may be expired externally.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self._spark = spark
        self._path = str(path)
        self._key = list(key)

    def exists(self, before: int | None = None) -> bool:
        return bool(self._live_commits(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state immediately prior to version `before`."""
        commits = self._live_commits(before)
        if not commits:
            raise FileNotFoundError(f"Nothing has been committed to {self._path}")
        snapshot, *change_sets = (
            read_table(self._spark, self._folder(commit)) for commit in commits
        )
        if not change_sets:
            return snapshot
        latest_changes = self._newest_per_key(change_sets)
        stored_key = F.struct(*self._key)
        changed_key = F.col("_changed_key")
        changed_keys = latest_changes.select(stored_key.alias("_changed_key"))
        unchanged_rows = snapshot.join(
            changed_keys, stored_key == changed_key, "left_anti"
        )
        return unchanged_rows.unionByName(
            latest_changes.filter("NOT _deleted").drop("_deleted")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by committing `df` as a new snapshot."""
        write_table(
            df, self._folder(_Commit(_next_version(self._live_commits()), _SNAPSHOT))
        )

    def merge(
        self,
        updates: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert `updates` by key and delete the keys in `deleted`.

        If a key appears in both, the upsert takes precedence. Streams pass their batch number as `version`.
        """
        commits = self._live_commits()
        if version is None:
            version = _next_version(commits)
        elif version < _next_version(commits):
            return
        if not commits:
            write_table(updates, self._folder(_Commit(version, _SNAPSHOT)))
            return
        changes = updates.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self._key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        write_table(changes, self._folder(_Commit(version, _CHANGES)))
        if len(commits) >= MAX_PENDING_CHANGES:
            write_table(self.read(), self._folder(_Commit(version, _SNAPSHOT)))

    def has_version(self, version: int) -> bool:
        return version < _next_version(self._live_commits())

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """Return the latest committed snapshot, followed by the change sets committed after it."""
        commits: list[_Commit] = []
        for folder_name in HadoopFileClient(self._spark).folders_holding(
            self._path, MANIFEST_FILE
        ):
            version, kind = folder_name.split("-")
            commit = _Commit(int(version), kind)
            if before is None or commit.version < before:
                commits = [commit] if kind == _SNAPSHOT else [*commits, commit]
        return commits

    def _folder(self, commit: _Commit) -> str:
        return join_path(self._path, f"{commit.version:012d}-{commit.kind}")

    def _newest_per_key(self, change_sets: list[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        changes_with_age = (
            df.withColumn("_age", F.lit(age))
            for age, df in enumerate(reversed(change_sets))
        )
        recency_rank = F.rank().over(Window.partitionBy(*self._key).orderBy("_age"))
        ranked_changes = reduce(DataFrame.unionByName, changes_with_age).withColumn(
            "_recency", recency_rank
        )
        return ranked_changes.filter("_recency = 1").drop("_recency", "_age")


def _next_version(commits: list[_Commit]) -> int:
    return commits[-1].version + 1 if commits else 0
