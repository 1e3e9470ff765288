"""Merge-on-read upserts on plain Parquet, whose cost scales with the change, not the table size.

A table is partitioned, for example by day or key range. A commit writes one directory per affected
partition, then a manifest listing the directories of every partition. The commit is visible only
once its manifest exists, so an interrupted write leaves the table unchanged. Concurrent writers
are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from tillwatch.errors import InputError
from tillwatch.frames import collect_at_most, create_small_df
from tillwatch.runtime import broadcast_if_small
from tillwatch.sources import files, schemas

MAX_PARTITIONS = 1_000_000

_LATEST = "_latest"


@dataclass(frozen=True)
class _Manifest:
    """The stored ``schema`` and each partition's directories: the base, then deltas in order."""

    schema: str
    part_width: int
    parts: dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one row per non-null key.

    Rows are range-partitioned on ``split_by``, an integer SQL expression. Each partition is
    compacted independently after ``max_changes`` upserts to keep reads cheap.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    split_by: str = "0"
    max_changes: int = 32

    def last_commit(self) -> int:
        """Return the latest commit ID, or -1 if there are no commits."""
        pointer_path = files.join(self.folder, _LATEST)
        if not files.exists(self.spark, pointer_path):
            return -1
        pointer = files.read_text(self.spark, pointer_path)
        if pointer.isdigit() and files.exists(
            self.spark, self._manifest_file(int(pointer))
        ):
            return int(pointer)
        return max(self._commits(), default=-1)

    def parts_of(self, rows: DataFrame, margin: int = 0) -> set[int]:
        """Return the partition IDs of ``rows``, plus ``margin`` neighbours on each side."""
        parts_df = rows.select(
            self._part(self._manifest().part_width).alias("part")
        ).distinct()
        part_ids = [
            row["part"] for row in collect_at_most(parts_df, MAX_PARTITIONS, "parts")
        ]
        return {
            part_id + offset
            for part_id in part_ids
            for offset in range(-margin, margin + 1)
        }

    def read(
        self, parts: Collection[int] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) at commit ``as_of`` (default: latest)."""
        manifest = self._manifest(as_of)
        selected = (
            manifest.parts.keys()
            if parts is None
            else manifest.parts.keys() & map(str, parts)
        )
        return self._merge(manifest, [manifest.parts[part] for part in selected])

    def changes(self, commit: int) -> DataFrame:
        """Return the rows upserted by a commit."""
        changes_df = self._scan(
            self._manifest(commit), self._folders(commit, "changes").values()
        )
        return changes_df.filter("not _gone").drop("_gone", "_home")

    def replace(
        self, rows: DataFrame, commit: int | None = None, part_width: int = 1
    ) -> None:
        """Overwrite the table, with ``part_width`` values of ``split_by`` per partition."""
        commit, staged_df = self._new_commit(commit), self._marked(rows, part_width)
        parts = {
            part: [path]
            for part, path in self._write(staged_df, commit, "snapshot").items()
        }
        self._publish(
            _Manifest(schemas.to_ddl(dict(staged_df.dtypes)), part_width, parts), commit
        )

    def upsert(
        self, rows: DataFrame, commit: int | None = None, moved: DataFrame | None = None
    ) -> None:
        """Insert or update ``rows``, which must have unique keys.

        If ``split_by`` can change for a key, ``moved`` must contain the stored rows being replaced.
        Streaming jobs derive ``commit`` from the batch ID so they can detect replayed batches.
        """
        if self.last_commit() < 0:
            self.replace(rows, commit)
            return
        commit, manifest = self._new_commit(commit), self._manifest()
        staged_df = self._marked(rows, manifest.part_width)
        if moved is not None:
            tombstones = self._marked(moved, manifest.part_width, gone=True)
            staged_df = staged_df.unionByName(
                tombstones.join(staged_df, [*self.keys, "_home"], "left_anti")
            )
        parts = dict(manifest.parts)
        for part, path in self._write(staged_df, commit, "changes").items():
            parts[part] = [*parts.get(part, []), path]
        if to_compact := {
            part: paths
            for part, paths in parts.items()
            if len(paths) > self.max_changes
        }:
            compacted_df = self._marked(
                self._merge(manifest, to_compact.values()), manifest.part_width
            )
            parts = {
                part: paths for part, paths in parts.items() if part not in to_compact
            }
            parts |= {
                part: [path]
                for part, path in self._write(compacted_df, commit, "snapshot").items()
            }
        self._publish(replace(manifest, parts=parts), commit)

    def unused_folders(self, keep_commits: int = 2) -> list[str]:
        """List directories unreferenced by the last ``keep_commits`` commits. Deletes nothing."""
        retained = self._commits()[-keep_commits:]
        referenced = {
            p
            for commit in retained
            for paths in self._manifest(commit).parts.values()
            for p in paths
        }
        expired = [commit for commit in self._commits() if commit not in retained]
        candidates = [
            self._folders(commit, kind)
            for commit in expired
            for kind in ("snapshot", "changes")
        ]
        unreferenced = {
            path for paths in candidates for path in paths.values()
        } - referenced
        return sorted(files.join(self.folder, path) for path in unreferenced)

    def _part(self, width: int) -> Column:
        return expr(f"coalesce(cast({self.split_by} as bigint) div {width}, 0)")

    def _marked(self, rows: DataFrame, width: int, gone: bool = False) -> DataFrame:
        """Add the partition ID (``_home``) and the tombstone flag for moved keys (``_gone``)."""
        return rows.withColumns({"_home": self._part(width), "_gone": lit(gone)})

    def _merge(
        self, manifest: _Manifest, partition_paths: Collection[list[str]]
    ) -> DataFrame:
        df = self._scan(manifest, [paths[0] for paths in partition_paths])
        if delta_paths := [path for paths in partition_paths for path in paths[1:]]:
            changes_df = self._scan(manifest, delta_paths)
            merge_keys = [*self.keys, "_home"]
            changed_keys = broadcast_if_small(changes_df.select(merge_keys))
            unchanged_df = df.join(changed_keys, merge_keys, "left_anti")
            latest_first = Window.partitionBy(merge_keys).orderBy(desc("_file"))
            latest_df = (
                changes_df.withColumn("_file", col("_metadata.file_path"))
                .withColumn("_place", row_number().over(latest_first))
                .filter("_place = 1 and not _gone")
            )
            df = latest_df.select(df.columns).unionByName(unchanged_df)
        return df.drop("_gone", "_home")

    def _scan(self, manifest: _Manifest, relative_paths: Collection[str]) -> DataFrame:
        if not relative_paths:
            return create_small_df(self.spark, [], manifest.schema)
        paths = [files.join(self.folder, path) for path in relative_paths]
        return self.spark.read.schema(manifest.schema).parquet(*paths)

    def _write(self, staged_df: DataFrame, commit: int, kind: str) -> dict[str, str]:
        rebalanced_df = staged_df.withColumn("part", col("_home")).hint(
            "rebalance", "part"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("part", *self.keys)
        path = files.join(self.folder, _commit_name(commit, kind))
        sorted_df.write.parquet(path, mode="overwrite", partitionBy="part")
        return self._folders(commit, kind)

    def _folders(self, commit: int, kind: str) -> dict[str, str]:
        commit_dir = _commit_name(commit, kind)
        paths = files.glob_paths(self.spark, self.folder, f"{commit_dir}/part=*")
        parts = [path.rpartition("=")[2] for path in paths]
        return {part: f"{commit_dir}/part={part}" for part in parts}

    def _commits(self) -> list[int]:
        manifest_paths = files.glob_paths(self.spark, self.folder, "[0-9]*-manifest")
        return [int(path.split("/")[-1].split("-")[0]) for path in manifest_paths]

    def _new_commit(self, commit: int | None) -> int:
        last_commit = self.last_commit()
        if commit is not None and commit <= last_commit:
            raise FileExistsError(self._manifest_file(commit))
        return last_commit + 1 if commit is None else commit

    def _manifest_file(self, commit: int) -> str:
        return files.join(self.folder, _commit_name(commit, "manifest"))

    def _manifest(self, commit: int | None = None) -> _Manifest:
        path = self._manifest_file(self.last_commit() if commit is None else commit)
        if not files.exists(self.spark, path):
            raise InputError(f"there is no table at {self.folder}")
        return _Manifest(**json.loads(files.read_text(self.spark, path)))

    def _publish(self, manifest: _Manifest, commit: int) -> None:
        """Publish a commit by writing the latest-commit pointer, then the manifest.

        In this order the pointer can be ahead of the commits, which is detectable, but never stale.
        """
        files.write_text(self.spark, files.join(self.folder, _LATEST), str(commit))
        files.write_text_atomic(
            self.spark, self._manifest_file(commit), json.dumps(asdict(manifest))
        )


def _commit_name(commit: int, kind: str) -> str:
    return f"{commit:010d}-{kind}"
