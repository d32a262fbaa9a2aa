"""Check that Python worker memory does not grow with Spark's input batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from greensward.operators import shapes
from greensward.sources.geoparquet import write_geoparquet
from tests.support.compare import get_query_plan
from tests.support.shapes import make_layer, make_polygon, make_ring

ANGLES = np.linspace(0, 2 * np.pi, 200, endpoint=False)
MAX_BYTES = 300_000


@pytest.fixture(scope="module")
def one_large_batch(spark):
    disc = make_polygon(
        make_ring(*np.column_stack([np.cos(ANGLES), np.sin(ANGLES)]).tolist())
    )
    return make_layer(spark, [disc] * 400).repartition(1)


def with_input_size_limit(kernel):
    def wrapper(*columns):
        assert sum(column.nbytes for column in columns) < MAX_BYTES
        return kernel(*columns)

    return wrapper


def test_geometries_are_validated_and_measured_in_chunks(one_large_batch, monkeypatch):
    for name in ("polygon_defects", "polygon_measures"):
        monkeypatch.setattr(shapes, name, with_input_size_limit(getattr(shapes, name)))
    assert shapes.with_area_sqm(one_large_batch).where("area_sqm > 0").count() == 400


def test_geoparquet_is_written_by_one_worker_per_task(
    one_large_batch, monkeypatch, tmp_path
):
    dataframe_cls, plans = type(one_large_batch), []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, *args):
        plans.append(get_query_plan(df))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    write_geoparquet(one_large_batch, str(tmp_path / "discs"))
    assert len(plans) == 1 and "EvalPython" not in plans[0]
