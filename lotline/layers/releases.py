"""Numbered gold releases that give readers a consistent snapshot of order lines, batches and dimensions.

A release is written alongside the current one and published by creating one empty marker file, which is atomic on
every file system and object store. It stores only new or changed month partitions and dimensions, and its manifest
references earlier releases for the rest. Releases are therefore immutable and must not be deleted.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotline.concurrency import run_concurrently
from lotline.layers.star import GOLD_TABLES, MEMBERS, Member, Star
from lotline.operators.reshape import union_all
from lotline.sources.literals import literal_rows
from lotline.sources.locations import Location, run_once, version_marker
from lotline.sources.storage import Partition, StoredTable, in_partitions

RELEASE_NAME = re.compile(r"release-(\d+)")
WHOLE_TABLE = "all"

# Version identifiers for change detection: either one per table or one per month partition.
Versions = Mapping[Member, str | Mapping[Partition, str]]

_PUBLISHED_MARKER = "_PUBLISHED"
_MANIFEST = "manifest.json"


class PartitionVersion(NamedTuple):
    """A manifest entry: a month partition (or ``WHOLE_TABLE``), its version, and the release that stores it."""

    month: Partition | str
    version: str
    release: int


class ReleaseStore:
    """Manage the releases in a directory. Supports concurrent readers but only one publisher at a time.

    Pass ``rebalance=False`` to publish facts read directly from tables with the same month partitioning.
    """

    def __init__(self, spark: SparkSession, releases_dir: str, rebalance: bool = True):
        self.spark = spark
        self._rebalance = rebalance
        self._folder = Location(spark, releases_dir)

    def current(self) -> int:
        """Return the latest published release number, or 0 if nothing has been published."""
        release_numbers = (
            int(match[1])
            for match in map(RELEASE_NAME.fullmatch, self._folder.names())
            if match
        )
        return next(
            (
                n
                for n in sorted(release_numbers, reverse=True)
                if (self._release(n) / _PUBLISHED_MARKER).exists()
            ),
            0,
        )

    def open(self, release_number: int | None = None) -> Star:
        """Open a published release, by default the current one. The result is a snapshot unaffected by later releases."""
        manifest = self._manifest(
            self.current() if release_number is None else release_number
        )
        if not manifest:
            raise FileNotFoundError(
                f"no such release is published in {self._folder.path}"
            )
        readers = {
            member: partial(self._read, member, entries)
            for member, entries in manifest.items()
        }
        return Star(self.spark, readers, is_stored=True)

    def new_months(self, versions: Versions) -> dict[Member, set[Partition | str]]:
        """Return each table's partitions in ``versions`` that are new or changed since the current release."""
        next_number = self.current() + 1
        manifest = self._next_manifest(versions)
        return {
            member: {
                entry.month
                for entry in manifest[member]
                if entry.release == next_number
            }
            for member in manifest
        }

    def prepare(
        self,
        gold: Star,
        versions: Versions | str,
        members: Collection[Member] = MEMBERS,
    ) -> None:
        """Write the changed partitions of ``members`` to the next release, unless already written at these versions."""
        versions, release_dir = _normalize_versions(versions, members), self._release(
            self.current() + 1
        )

        def write_partitions(member: Member, months: set[Partition | str]) -> None:
            rebalance = self._rebalance and gold.needs_gathering(member)
            target = StoredTable(
                self.spark, GOLD_TABLES[member], release_dir.path, rebalance
            )
            df = (
                gold[member]
                if WHOLE_TABLE in months
                else gold[member].filter(in_partitions("month_index", months))
            )
            # The marker is inside the table directory, so overwriting the table from another source deletes it.
            run_once(
                version_marker(target.location, versions[member]),
                partial(target.overwrite, df),
            )

        changed_months = self.new_months(versions)
        run_concurrently(
            self.spark,
            [
                partial(write_partitions, member, months)
                for member, months in changed_months.items()
                if months
            ],
        )

    def publish(
        self,
        gold: Star,
        versions: Versions | str,
        members: Collection[Member] = MEMBERS,
        release_tag: str | None = None,
    ) -> int:
        """Publish the next release unless these versions are already current. Return the current release number.

        A new ``release_tag`` forces a new release even if no table has changed.
        """
        versions = _normalize_versions(versions, members)
        current_number = self.current()
        manifest = self._next_manifest(versions)
        release_dir = self._release(current_number + 1)
        is_new_tag = (
            release_tag
            and not version_marker(self._release(current_number), release_tag).exists()
        )
        if manifest == self._manifest(current_number) and not is_new_tag:
            return current_number
        self.prepare(gold, versions, members)
        (release_dir / _MANIFEST).write_json(
            {GOLD_TABLES[member].name: entries for member, entries in manifest.items()}
        )
        version_marker(release_dir, release_tag).touch()
        (release_dir / _PUBLISHED_MARKER).touch()
        return current_number + 1

    def _next_manifest(
        self, versions: Versions
    ) -> dict[Member, list[PartitionVersion]]:
        current_number, manifest = self.current(), {}
        current_manifest = self._manifest(current_number)
        for member, version in versions.items():
            release_by_version = {
                entry[:2]: entry.release for entry in current_manifest.get(member, [])
            }
            requested_versions = sorted(
                (
                    {WHOLE_TABLE: version}.items()
                    if isinstance(version, str)
                    else version.items()
                ),
                key=str,
            )
            manifest[member] = [
                PartitionVersion(
                    *entry, release_by_version.get(entry, current_number + 1)
                )
                for entry in requested_versions
            ]
        return manifest

    def _manifest(self, release_number: int) -> dict[Member, list[PartitionVersion]]:
        release_dir = self._release(release_number)
        raw_manifest = (
            (release_dir / _MANIFEST).read_json()
            if (release_dir / _PUBLISHED_MARKER).exists()
            else {}
        )
        members_by_name = {table.name: member for member, table in GOLD_TABLES.items()}
        return {
            members_by_name[name]: [PartitionVersion(*entry) for entry in entries]
            for name, entries in raw_manifest.items()
        }

    def _read(self, member: Member, entries: list[PartitionVersion]) -> DataFrame:
        table, dfs = GOLD_TABLES[member], []
        for release_number in sorted({entry.release for entry in entries}):
            source = StoredTable(self.spark, table, self._release(release_number).path)
            months = [
                entry.month for entry in entries if entry.release == release_number
            ]
            dfs.append(
                source.read()
                if WHOLE_TABLE in months
                else source.read_partitions(months)
            )
        return union_all(dfs or [literal_rows(self.spark, [], table.ddl)])

    def _release(self, release_number: int) -> Location:
        return self._folder / f"release-{release_number:06d}"


def _normalize_versions(
    versions: Versions | str, members: Collection[Member]
) -> Versions:
    """Map each member to its version. A single string applies to every table."""
    return {
        member: versions if isinstance(versions, str) else versions[member]
        for member in members
    }
