"""Staged commits: outputs are written to a staging area and then renamed into place.

Spark's overwrite mode deletes the old files before the new ones are in place, and covers one
output at a time. A load must update a month, the lookup tables and the ledger together, without
losing the month in a crash. A job therefore writes under ``_staging`` and records the required
renames in a manifest before applying them. If it crashes partway through the renames, the next
job completes them. Replaced data is retained under ``_replaced``.

Views and external programs read table folders without checking for manifests. During a partition
swap, the folder therefore contains a conflicting marker partition that makes any read fail.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lastro.runtime import map_concurrently, utc_now
from lastro.sources.files import Folder

_STAGING_DIR = "_staging"
_REPLACED_DIR = "_replaced"
_RENAME_MANIFEST = "renames.json"
_PARTIAL_PUBLISH_MARKER = "half_published=true"

# A job's threads can stage concurrently, but must not mistake an active publish for a crashed one.
_publish_lock = RLock()


class StagingArea:
    """Holds unpublished outputs in ``folder``, at the relative paths they will be published to."""

    def __init__(self, spark: SparkSession, target: Folder, name: str):
        self.target = target
        self._new = f"{_STAGING_DIR}/{name}/new"
        self._old = f"{_REPLACED_DIR}/{name}"
        self._chosen: list[str] = []
        self._withdrawn: set[str] = set()
        self.folder = Folder(spark, target.path(self._new))

    def publish(self, *rel_paths: str) -> None:
        """Mark paths for publishing. A target path with no staged replacement is only archived."""
        self._chosen.extend(rel_paths)

    def withdraw(self, name: str) -> None:
        """Exclude a top-level name in the target, and everything under it, from publishing."""
        self._withdrawn.add(name)

    def renames(self) -> list[tuple[str, str]]:
        """Build the ordered renames that publish the outputs, with paths relative to the target."""
        renames, swapped_tables = [], set()
        for rel_path in dict.fromkeys(self._chosen):
            if rel_path.partition("/")[0] in self._withdrawn:
                continue
            if self.target.exists(rel_path):
                renames.append((rel_path, f"{self._old}/{rel_path}"))
                table, _, partition = rel_path.partition("/")
                if "=" in partition:
                    swapped_tables.add(table)
            if self.folder.exists(rel_path):
                renames.append((f"{self._new}/{rel_path}", rel_path))
        for marker in (
            f"{table}/{_PARTIAL_PUBLISH_MARKER}" for table in swapped_tables
        ):
            self.folder.write_text(
                f"{marker}/note", "The next writer will finish this change."
            )
            staged_marker = f"{self._new}/{marker}"
            renames = [
                (staged_marker, marker),
                *renames,
                (marker, f"{staged_marker}.done"),
            ]
        return renames


@contextmanager
def staged(spark: SparkSession, root: str) -> Iterator[StagingArea]:
    """Yield a staging area in ``root`` and publish it on exit, unless the block raises."""
    target = Folder(spark, root)
    finish_publishing(target)
    staging_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
    staging_path = f"{_STAGING_DIR}/{staging_id}"
    target.make_temporary(staging_path)
    try:
        stage = StagingArea(spark, target, staging_id)
        yield stage
        renames = stage.renames()
    except BaseException:
        target.remove_temporary()
        raise
    target.keep(staging_path)
    with _publish_lock:
        target.write_text(f"{staging_path}/{_RENAME_MANIFEST}", json.dumps(renames))
        finish_publishing(target)
    target.remove_temporary()


def publish_tables(root: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish DataFrames together as ``<name>.parquet`` in ``root`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with staged(spark, root) as stage:

        def stage_table(name: str) -> None:
            tables[name].write.parquet(stage.folder.path(f"{name}.parquet"))
            stage.publish(f"{name}.parquet")

        map_concurrently(spark, stage_table, tables)
    return {
        name: spark.read.schema(df.schema).parquet(stage.target.path(f"{name}.parquet"))
        for name, df in tables.items()
    }


def is_live_warehouse(folder: Folder) -> bool:
    """Check for a staging directory, which distinguishes a live warehouse from an export."""
    return folder.exists(_STAGING_DIR)


def list_pending_manifests(target: Folder) -> list[str]:
    """List manifests that are not fully applied. Outputs may be missing while any is pending."""
    with _publish_lock:
        manifests = (
            f"{_STAGING_DIR}/{name}/{_RENAME_MANIFEST}"
            for name in target.names(_STAGING_DIR)
        )
        return list(filter(target.exists, manifests))


def finish_publishing(target: Folder) -> None:
    """Apply all pending renames, whether recorded by this job or by an interrupted one."""
    with _publish_lock:
        for manifest in list_pending_manifests(target):
            for source, destination in json.loads(target.read_text(manifest)):
                if not target.exists(destination) and not target.exists(
                    f"{source}.done"
                ):
                    target.move(source, destination)
            target.move(manifest, f"{manifest}.done")
