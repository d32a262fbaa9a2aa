import pytest

from greensward import cli
from greensward.errors import DataError
from greensward.plans.runner import FinishedStudy, run_study
from greensward.plans.settings import StudySettings, Thresholds
from tests.support.compare import column
from tests.support.town import save, write_town_dataset

LENIENT_SETTINGS = StudySettings(thresholds=Thresholds(0, 0, 9000, 9000))


def test_run_fails_fast_on_invalid_inputs(spark, tmp_path):
    output_dir = tmp_path / "study"
    with pytest.raises(DataError, match="tract_features"):
        run_study(spark, tmp_path, output_dir)
    input_dir = write_town_dataset(tmp_path / "raw")
    save(tmp_path / "raw" / "tagged_features.parquet", "place_responses", [])
    with pytest.raises(SystemExit, match="required columns"):
        cli.main(["run", input_dir, str(output_dir)])
    assert not output_dir.exists()


def test_finished_study_uses_persisted_parks_for_joins(spark, tmp_path):
    run_study(spark, write_town_dataset(tmp_path / "raw"), str(tmp_path / "study"))
    save(tmp_path / "raw" / "tagged_features.parquet", "tagged_features", [])
    assert FinishedStudy(spark, str(tmp_path / "study")).park_blocks.slots == 3
