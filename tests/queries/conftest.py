"""The queries run on one finished study and are held against a plain Python model of it."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from greensward.plans.runner import FinishedStudy, run_study
from tests.support.compare import collect_rows
from tests.support.model import Model


@pytest.fixture(scope="session")
def model(jts, data_dir) -> Model:
    return Model(jts, data_dir)


@pytest.fixture(scope="session")
def study_dir(spark, data_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("study"))
    run_study(spark, data_dir, folder)
    return folder


@pytest.fixture(scope="session")
def run(spark, study_dir):
    """Runs a query, by default on the finished study, checks its columns and returns its rows."""
    listed = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    columns = dict(line.split(": ") for line in listed)

    def rows(query, folder=None):
        result = query(spark, folder or study_dir)
        assert ", ".join(map(" ".join, result.dtypes)) == columns[query.__name__]
        return collect_rows(result)

    return rows


@pytest.fixture(scope="session")
def tracts(spark, study_dir) -> pd.DataFrame:
    """The stored access table, with short names for its two measures."""
    table = FinishedStudy(spark, study_dir).access.drop("geometry").toPandas()
    return table.assign(
        area=table.park_sqm_per_capita,
        distance=table.nearest_park_distance_m,
        state=table.geoid.str[:2],
        county_id=table.geoid.str[:5],
        is_low=table.access_tier.str.contains("Low"),
    ).sort_values("geoid", ignore_index=True)
