"""Run the study pipeline and resume it after an interruption.

Each completed stage commits a fingerprint of its dependencies: its raw files, its settings and the
commit versions of its upstream stages. Later runs skip the stage while the fingerprint matches.
An interrupted stage has no committed fingerprint, so it is rerun.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from greensward.errors import DataError
from greensward.functions.sql import summarize, union_all
from greensward.operators.profile import row_count
from greensward.operators.shapes import with_centroid
from greensward.plans import stages
from greensward.plans.access import ACCESS_COLUMNS
from greensward.plans.folder import StudyFolder
from greensward.plans.settings import StudySettings, TableNames, Thresholds
from greensward.plans.study import Study
from greensward.sources.files import Location
from greensward.sources.geojson import scan_geojson
from greensward.sources.geoparquet import scan_results
from greensward.sources.raw import raw_table_path, read_raw_table
from greensward.sources.snapshots import CommitLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and its dependencies."""

    run: Callable[[Study], None]
    raw_tables: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    after: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.run.__name__


STAGES = (
    Stage(stages.prepare_zones, ("tract_features",), ("state", "county")),
    Stage(
        stages.clean_attributes,
        ("survey_responses",),
        ("survey_year", "state", "county", "strict"),
    ),
    Stage(
        stages.prepare_amenities,
        ("tagged_features", "place_responses"),
        ("park_tags", "strict", "accept_nad83"),
    ),
    Stage(
        stages.enrich_zones,
        settings=("strict",),
        after=("prepare_zones", "clean_attributes"),
    ),
    Stage(
        stages.load_layers,
        settings=("tables",),
        after=("enrich_zones", "prepare_amenities"),
    ),
    Stage(stages.zone_access, settings=("thresholds",), after=("load_layers",)),
    Stage(stages.export_results, after=("zone_access",)),
)
STAGE_NAMES = tuple(stage.name for stage in STAGES)


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StudySettings = StudySettings(),
    stop_after: str = STAGE_NAMES[-1],
) -> list[str]:
    """Run the stages that are stale in ``output_dir`` through ``stop_after``; return their names."""
    selected = STAGES[: STAGE_NAMES.index(stop_after) + 1]
    signatures = {
        name: _raw_table_signature(spark, input_dir, name)
        for s in selected
        for name in s.raw_tables
    }
    study = Study(spark, input_dir, settings, output_dir)
    run_log = CommitLog(spark, f"{output_dir}/progress/runs")
    run = {
        "number": run_log.latest.get("number", 0) + 1,
        "input_dir": Location(spark, input_dir).uri,
        "settings": asdict(settings),
    }
    versions, executed = {}, []
    for stage in selected:
        stage_log = CommitLog(spark, f"{output_dir}/progress/{stage.name}")
        fingerprint = _fingerprint(
            [signatures[name] for name in stage.raw_tables],
            [run["settings"][name] for name in stage.settings],
            [versions[name] for name in stage.after],
        )
        if stage_log.latest.get("fingerprint") == fingerprint:
            log.info("Stage %s is up to date", stage.name)
        else:
            log.info("Running stage %s", stage.name)
            # Invalidate earlier commits first: they won't match the outputs, even if this run fails.
            if not executed:
                run_log.commit({**run, "finished": False})
            stage_log.commit({})
            stage.run(study)
            stage_log.commit({"fingerprint": fingerprint, "run": run["number"]})
            executed.append(stage.name)
        versions[stage.name] = stage_log.version
    if selected == STAGES and not run_log.latest["finished"]:
        run_log.commit({**run, "finished": True})
    return executed


def stage_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each stage's last run number and current output row count for a finished study."""
    study = FinishedStudy(spark, output_dir)
    folder = study.stored
    tables = study.settings.tables
    scan_features = partial(scan_geojson, spark, properties="name string")
    outputs = (
        [scan_features(folder.layer_path("zones"))],
        [study.attributes],
        [scan_features(folder.layer_path("parks"))],
        [scan_features(folder.layer_path("enriched_zones"))],
        [folder.table(tables.zones), folder.table(tables.parks)],
        [study.access],
        [
            scan_results(spark, study.published),
            scan_features(folder.export_path("geojson")),
        ],
    )
    summaries = []
    for stage_no, (name, output_dfs) in enumerate(zip(STAGE_NAMES, outputs), start=1):
        run_no = CommitLog(spark, f"{output_dir}/progress/{name}").latest["run"]
        count_df = row_count(union_all(df.selectExpr("1 AS one") for df in output_dfs))
        labels = (
            f"{stage_no} AS stage_no",
            f"'{name}' AS stage",
            f"{run_no} AS completed_in_run",
        )
        summaries.append(count_df.selectExpr(*labels, "row_count"))
    return union_all(summaries)


class FinishedStudy(Study):
    """A study that reads the outputs of ``run_study`` instead of recomputing them."""

    def __init__(self, spark: SparkSession, output_dir: str):
        run = CommitLog(spark, f"{output_dir}/progress/runs").latest
        if not run.get("finished"):
            raise DataError(f"The study in {output_dir} has not been run to its end")
        saved_settings = run["settings"]
        nested_settings = {
            "thresholds": Thresholds(*saved_settings["thresholds"]),
            "tables": TableNames(*saved_settings["tables"]),
        }
        super().__init__(
            spark, run["input_dir"], StudySettings(**saved_settings | nested_settings)
        )
        self.stored = StudyFolder(spark, str(output_dir))

    @cached_property
    def zones(self) -> DataFrame:
        return self.stored.zones()

    @cached_property
    def attributes(self) -> DataFrame:
        return self.stored.attributes(self.settings.survey_year)

    @cached_property
    def enriched_zones(self) -> DataFrame:
        return self.stored.table(self.settings.tables.zones)

    @cached_property
    def parks(self) -> DataFrame:
        return self.stored.table(self.settings.tables.parks)

    @cached_property
    def parks_as_stored(self) -> DataFrame:
        return self.parks

    @cached_property
    def access(self) -> DataFrame:
        return self.stored.table(self.settings.tables.access)

    @cached_property
    def access_figures(self) -> DataFrame:
        return with_centroid(self.access).select(*ACCESS_COLUMNS, "lon", "lat")

    @cached_property
    def stored_access(self) -> DataFrame:
        return self.access

    @cached_property
    def published(self) -> str:
        return self.stored.export_path("geoparquet")


def open_study(spark: SparkSession, folder: str) -> Study:
    """Open the study in ``folder``, which contains either raw tables or ``run_study`` output."""
    has_run_log = Location(spark, f"{folder}/progress/runs").exists()
    return FinishedStudy(spark, folder) if has_run_log else Study(spark, folder)


def _raw_table_signature(spark: SparkSession, input_dir: str, name: str) -> list[int]:
    """Validate a raw table; return its file count and a hash of file paths, sizes and mtimes."""
    read_raw_table(spark, input_dir, name)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(raw_table_path(input_dir, name))
    digest = "bit_xor(xxhash64(path, length, modificationTime))"
    return list(summarize(files, [], files="count(*)", digest=digest).first())


def _fingerprint(*dependencies: list) -> str:
    return hashlib.sha256(json.dumps(dependencies, sort_keys=True).encode()).hexdigest()
