"""The output directory layout of a study, with a reader for each output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from greensward.plans.amenities import PARK_SCHEMA
from greensward.plans.attributes import ATTRIBUTE_SCHEMA, VALUE_SCHEMA
from greensward.plans.zones import FLAG_SCHEMA, ZONE_SCHEMA
from greensward.sources.csv import read_attributes_csv
from greensward.sources.geojson import read_geojson
from greensward.sources.tables import read_layer_table, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyFolder:
    """The outputs of one study under ``root``. Each output is overwritten atomically."""

    spark: SparkSession
    root: str

    def layer_path(self, name: str) -> str:
        return f"{self.root}/prepared/{name}"

    def attributes_path(self, survey_year: int) -> str:
        return self.layer_path(f"attributes_{survey_year}")

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def export_path(self, file_format: str) -> str:
        return f"{self.root}/published/{file_format}"

    def zones(self) -> DataFrame:
        """Read the zone layer, including duplicates and invalid geometries."""
        schema = f"{ZONE_SCHEMA}, source_digest bigint"
        return read_geojson(self.spark, self.layer_path("zones"), schema)

    def attributes(self, survey_year: int) -> DataFrame:
        """Read the attribute table for ``survey_year``."""
        return read_attributes_csv(
            self.spark, self.attributes_path(survey_year), ATTRIBUTE_SCHEMA
        )

    def parks(self) -> DataFrame:
        """Read the park layer."""
        return read_geojson(self.spark, self.layer_path("parks"), PARK_SCHEMA)

    def enriched_zones(self) -> DataFrame:
        """Read the zones enriched with attributes and flags."""
        schema = f"{ZONE_SCHEMA}, {VALUE_SCHEMA}, {FLAG_SCHEMA}"
        return read_geojson(self.spark, self.layer_path("enriched_zones"), schema)

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        return read_layer_table(self.spark, self.table_path(name))

    def save_report(self, name: str, report: DataFrame) -> None:
        """Overwrite the named report. Use the ``report`` method to read it back."""
        replace_table(report, f"{self.root}/reports/{name}")
        log.info("Saved the report %s/reports/%s", self.root, name)

    def report(self, name: str) -> DataFrame:
        return read_layer_table(self.spark, f"{self.root}/reports/{name}")

    def save_set_aside(self, name: str, rejected: DataFrame) -> None:
        """Write a job's rejected rows, and log a warning if there are any."""
        replace_table(rejected, f"{self.root}/set_aside/{name}")
        if count := self.set_aside(name).count():
            log.warning("Set %d rows aside in %s/set_aside/%s", count, self.root, name)

    def set_aside(self, name: str) -> DataFrame:
        """Read a job's rejected rows, each with its rejection ``reason``."""
        return read_layer_table(self.spark, f"{self.root}/set_aside/{name}")
