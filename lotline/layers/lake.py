"""Open a job's source directory: a built data root, a releases directory, a single release, or raw extracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from lotline.layers.bronze import read_bronze
from lotline.layers.gold import derive_gold, read_gold, write_gold
from lotline.layers.releases import RELEASE_NAME, ReleaseStore
from lotline.layers.star import Member, Star
from lotline.sources.extracts import Extracts, read_extracts
from lotline.sources.layout import LakeLayout
from lotline.sources.locations import Location
from lotline.sources.master import MasterData
from lotline.sources.scratch import temporary_folder


def is_data_root(spark: SparkSession, source_dir: str) -> bool:
    """Return whether the directory contains a materialized gold layer."""
    return Location(spark, LakeLayout(source_dir).gold).exists()


def open_master(spark: SparkSession, source_dir: str) -> MasterData:
    """Open a source directory's master data. Releases use the copy stored alongside them, or else the data root's."""
    release = _resolve_release(spark, source_dir)
    roots = (
        [release[0], release[0].parent()] if release else [Location(spark, source_dir)]
    )
    candidate_paths = (LakeLayout(root.path).master for root in roots)
    return MasterData(
        spark,
        next(
            (path for path in candidate_paths if Location(spark, path).exists()),
            source_dir,
        ),
    )


def open_extracts(spark: SparkSession, source_dir: str) -> Extracts:
    """Open the extracts with their master data, from the bronze layer if it exists and from raw files otherwise."""
    lake = LakeLayout(source_dir)
    master = open_master(spark, source_dir)
    if Location(spark, lake.bronze).exists():
        return read_bronze(lake.bronze, master)
    return read_extracts(spark, source_dir, master)


def open_star(spark: SparkSession, source_dir: str) -> Star:
    """Open the published release, falling back to materialized gold and then to gold derived from the extracts."""
    release = _resolve_release(spark, source_dir)
    if release:
        releases_dir, release_number = release
        return ReleaseStore(spark, releases_dir.path).open(release_number)
    if is_data_root(spark, source_dir):
        return read_gold(spark, LakeLayout(source_dir).gold)
    return derive_gold(open_extracts(spark, source_dir))


def open_stored_star(
    spark: SparkSession, source_dir: str, members: Iterable[Member]
) -> Star:
    """Open gold for jobs that depend on its storage layout. For a raw directory, materialize ``members`` first."""
    star, members = open_star(spark, source_dir), list(members)
    if star.is_stored:
        return star
    stored_star = write_gold(star, temporary_folder(spark).path, members)
    return star.replace(
        {member: lambda member=member: stored_star[member] for member in members}
    )


def _resolve_release(
    spark: SparkSession, source_dir: str
) -> tuple[Location, int] | None:
    """Resolve ``source_dir`` to a releases directory and release number, or None if it has no release."""
    source = Location(spark, source_dir)
    name_match = RELEASE_NAME.fullmatch(source.name)
    if name_match:
        return source.parent(), int(name_match[1])
    for releases_dir in (Location(spark, LakeLayout(source_dir).releases), source):
        release_number = ReleaseStore(spark, releases_dir.path).current()
        if release_number:
            return releases_dir, release_number
    return None
