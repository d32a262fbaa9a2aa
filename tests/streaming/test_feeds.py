"""Test streaming jobs across restarts, with late and duplicate records in the second batch."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from greensward.plans.zones import prepare_zones
from greensward.streaming import feed
from greensward.streaming.attributes import SurveyUpsert
from greensward.streaming.edits import EditActivity, ParkHistory, StaleZones
from tests.support.compare import column, collect_rows
from tests.support.town import (
    ACS_HEADER,
    cells,
    make_timestamp,
    make_edit,
    geoid,
    make_rectangle,
    make_response,
    save,
    table,
    tract,
)

SHAPE = make_rectangle(1, 1, 2, 2)
GRASS_TAGS = {"landuse": "grass"}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a runner that restarts the job per batch and returns the final result as sorted tuples."""

    def run_batches(job_class, table_name, *batches, **job_kwargs):
        for batch_id, rows in enumerate(batches):
            save(tmp_path / "feed" / f"{batch_id}.parquet", table_name, rows)
            result_df = job_class(spark, tmp_path / "job", **job_kwargs).catch_up(
                tmp_path / "feed"
            )
        return sorted(tuple(row.values()) for row in collect_rows(result_df))

    return run_batches


def test_late_response_inserts_tracts_without_overwriting_newer_data(
    spark, tmp_path, deliver
):
    newer = make_response(1, [ACS_HEADER, cells(1, "20")], 5)
    malformed = make_response(2, "<html>")
    older = make_response(3, [ACS_HEADER, cells(1, "10"), cells(2, "11")], 1)
    batches = [newer, malformed], [older, malformed, newer]
    deliver(SurveyUpsert, "survey_responses", *batches)
    job = SurveyUpsert(spark, tmp_path / "job")
    assert dict(job.result()["geoid", "total_pop"].collect()) == {
        geoid(1): 20,
        geoid(2): 11,
    }
    assert column(job.set_aside.read(), "reason") == ["unreadable"]


def test_late_versions_correct_the_history(deliver):
    first_batch = [
        make_edit(1, 7, 1, SHAPE, tags=GRASS_TAGS),
        make_edit(4, 7, 4, None),
        make_edit(5, 8, 1, SHAPE),
    ]
    second_batch = [
        make_edit(2, 7, 2, SHAPE),
        make_edit(6, 8, 1, SHAPE, tags=GRASS_TAGS),
        *first_batch,
    ]
    history = deliver(ParkHistory, "feature_edits", first_batch, second_batch)
    assert history == [
        (
            "way",
            7,
            1,
            "modify",
            False,
            None,
            make_timestamp(1),
            make_timestamp(2),
            False,
        ),
        (
            "way",
            7,
            2,
            "modify",
            True,
            None,
            make_timestamp(2),
            make_timestamp(4),
            False,
        ),
        ("way", 7, 4, "delete", False, None, make_timestamp(4), None, True),
    ]


def test_replay_after_post_write_failure_does_not_double_count(deliver, configure):
    class FailAfterWriteJob(EditActivity):
        def absorb(self, batch_df):
            super().absorb(batch_df)
            raise ConnectionError

    configure("spark.sql.session.timeZone", "America/Chicago")
    first_batch = [
        make_edit(1, 7, 1, SHAPE, received_at=make_timestamp(2)),
        make_edit(2, 8, 1, None, tags=None),
    ]
    second_batch = [
        make_edit(3, 9, 1, SHAPE, edit_type="create", received_at=make_timestamp(21)),
        *first_batch,
    ]
    with pytest.raises(StreamingQueryException):
        deliver(FailAfterWriteJob, "feature_edits", first_batch)
    counts = deliver(EditActivity, "feature_edits", first_batch, second_batch)
    assert counts == [(1, date(2026, 1, 2), 3, 1, 1, 1, 2, 1)]


@pytest.mark.parametrize("files", [1, 2])
def test_backfill_copies_archive_only_when_fewer_files_than_batches(
    spark, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(feed, "work_folder", lambda *_: str(tmp_path / "copy"))
    edits = [make_edit(version, 7, version, SHAPE) for version in range(1, 5)]
    for file_index in range(files):
        save(
            tmp_path / "archive" / f"{file_index}.parquet",
            "feature_edits",
            edits[file_index::files],
        )
    history_df = ParkHistory(spark, tmp_path / "job").backfill(
        tmp_path / "archive", batches=2
    )
    assert sorted(column(history_df, "version")) == [1, 2, 3, 4]
    assert len(list(tmp_path.glob("job/progress/commits/[0-9]*"))) == 2
    assert (tmp_path / "copy").exists() == (files == 1)


def test_stale_zones_counts_each_edit_once_per_zone(spark, deliver):
    zones_df = prepare_zones(
        table(spark, "tract_features", [tract(0), tract(1), tract(2)])
    )
    first_batch = [
        make_edit(1, 7, 3, make_rectangle(8, 1, 10, 2)),
        make_edit(2, 8, 1, make_rectangle(21, 1, 22, 2), tags=GRASS_TAGS),
    ]
    second_batch = [
        make_edit(3, 7, 2, SHAPE),
        make_edit(4, 9, 1, SHAPE, srid=None),
        *first_batch,
    ]
    stale_zones = deliver(
        StaleZones, "feature_edits", first_batch, second_batch, zones=zones_df
    )
    assert stale_zones == [
        (geoid(0), 2, 1, make_timestamp(2), make_timestamp(3)),
        (geoid(1), 1, 1, make_timestamp(3), make_timestamp(3)),
    ]
