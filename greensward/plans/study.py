"""Lazily built DataFrames for a study, derived from a directory of raw tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from greensward.errors import Split
from greensward.operators.blocks import BlockedLayer
from greensward.operators.packing import unpacked
from greensward.operators.shapes import with_centroid
from greensward.plans.access import (
    ACCESS_COLUMNS,
    block_parks,
    locate_zones,
    rate_zones,
)
from greensward.plans.amenities import prepare_amenities
from greensward.plans.attributes import clean_attributes
from greensward.plans.folder import StudyFolder
from greensward.plans.settings import StudySettings
from greensward.plans.zones import (
    prepare_zones,
    unique_zones,
    valid_zones,
    with_attributes,
)
from greensward.runtime import (
    run_concurrently,
    materialize,
    save_and_reload,
    repartition_small_scan,
    work_folder,
)
from greensward.sources.geoparquet import write_geoparquet
from greensward.sources.raw import raw_table_path, read_raw_table
from greensward.sources.replies import read_place_boundaries
from greensward.sources.tables import write_clustered


class Study:
    """The layers and tables of one study, built on first access and cached per instance.

    Outputs are written to ``output_dir``, which defaults to a new directory in shared storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: StudySettings = StudySettings(),
        output_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings
        self._output_dir = output_dir
        self._folder_lock = Lock()

    @cached_property
    def folder(self) -> StudyFolder:
        """The output folder, resolved lazily so read-only studies do not need shared storage."""
        # Lock so that concurrent stages all resolve to the same output directory.
        with self._folder_lock:
            self._output_dir = self._output_dir or work_folder(self.spark, "study")
        return StudyFolder(self.spark, str(self._output_dir))

    def raw(self, name: str) -> DataFrame:
        """Read a raw table without transforming it."""
        return read_raw_table(self.spark, self.data_dir, name)

    def raw_path(self, name: str) -> str:
        """Where a raw table is stored, once it has been found there with its required columns."""
        self.raw(name)
        return raw_table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read a raw table, repartitioned across all cores as parsing costs far more than I/O."""
        return repartition_small_scan(self.raw(name))

    @cached_property
    def zones(self) -> DataFrame:
        """All normalized tract rows, including duplicates and invalid geometries."""
        features = self.table("tract_features")
        return prepare_zones(features, self.settings.state, self.settings.county)

    @cached_property
    def valid_zones(self) -> DataFrame:
        """Deduplicated tracts with valid geometry, including unpopulated tracts."""
        return valid_zones(self.zones)

    @cached_property
    def zone_centres(self) -> DataFrame:
        """The centroids of the valid zones."""
        return materialize(
            with_centroid(self.valid_zones).select("geoid", "lon", "lat")
        )

    @cached_property
    def attributes(self) -> DataFrame:
        """Population, income and housing per tract in the study's survey year."""
        return clean_attributes(self.table("survey_responses"), self.settings).kept

    @cached_property
    def enriched_zones(self) -> DataFrame:
        """One row per tract, with its attributes and data quality flags."""
        deduplicated_zones = (
            unique_zones(self.zones).enforced(self.settings.strict).kept
        )
        return with_attributes(deduplicated_zones, self.attributes).drop("is_matched")

    @cached_property
    def places(self) -> DataFrame:
        """The study areas, each with its boundary if the geocoder returned one."""
        return read_place_boundaries(self.table("place_responses"))

    @cached_property
    def _packed_amenities(self) -> Split:
        options = (
            self.settings.park_tags,
            self.settings.strict,
            self.settings.accept_nad83,
        )
        return prepare_amenities(
            self.table("tagged_features"), self.places, *options, pack=True
        )

    @cached_property
    def amenities(self) -> Split:
        """Parks with their assigned IDs, and the rejected features."""
        parks, rejected = self._packed_amenities
        return Split(unpacked(parks), rejected)

    @cached_property
    def parks(self) -> DataFrame:
        """Parks with their assigned IDs, including those with invalid geometry."""
        return self.amenities.kept

    @cached_property
    def parks_as_stored(self) -> DataFrame:
        """``parks`` with geometry still packed, so downstream steps can avoid repacking it."""
        return self._packed_amenities.kept

    @cached_property
    def park_blocks(self) -> BlockedLayer:
        """The valid parks, prepared for spatial joins."""
        return block_parks(self.parks_as_stored)

    @cached_property
    def located_zones(self) -> DataFrame:
        """The populated tracts with their geometry validity and centroid."""
        return locate_zones(self.enriched_zones)

    def _rate(self, get_located_zones: Callable[[], DataFrame]) -> DataFrame:
        zones, parks = run_concurrently(
            self.spark, get_located_zones, lambda: self.park_blocks
        )
        return rate_zones(zones, parks, self.settings.thresholds)

    @cached_property
    def _rated_zones(self) -> DataFrame:
        return self._rate(lambda: self.located_zones)

    @cached_property
    def access(self) -> DataFrame:
        """The access table, saved in columnar format so geometry is only read when needed."""
        return save_and_reload(self._rated_zones.select(*ACCESS_COLUMNS, "geometry"))

    @cached_property
    def access_figures(self) -> DataFrame:
        """The access table with centroids only. Use ``located_zones`` for the full geometry."""
        return save_and_reload(self._rated_zones.select(*ACCESS_COLUMNS, "lon", "lat"))

    @cached_property
    def stored_access(self) -> DataFrame:
        """The persisted access table, optimized for lookups by location, geoid and tier.

        Geometry stays packed from ``locate_zones`` until the rows are sorted for writing.
        """
        rated_zones = self._rate(lambda: locate_zones(self.enriched_zones, pack=True))
        access = rated_zones.select(*ACCESS_COLUMNS, "geometry")
        store_access(access, self.folder.table_path(self.settings.tables.access))
        return self.folder.table(self.settings.tables.access)

    @cached_property
    def published(self) -> str:
        """The path of the access table's GeoParquet export, the only input to dashboards."""
        return write_geoparquet(self.access, self.folder.export_path("geoparquet"))


def store_access(access: DataFrame, path: str) -> None:
    """Overwrite the access table, optimizing its layout for location, geoid and tier lookups."""
    write_clustered(access, path, "geoid", ["access_tier"])
