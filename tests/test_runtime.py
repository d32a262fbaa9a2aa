import re
from types import SimpleNamespace

import pytest

from greensward.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    save_and_reload,
    shared_folder,
    work_folder,
)
from greensward.sources.database import Database
from tests.support.compare import get_query_plan

UNCONFIGURED_CLUSTER = SimpleNamespace(
    sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None), conf={}
)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = work_folder(spark, "job")
    second = work_folder(spark, "job")
    assert first != second
    assert spark.conf.get(CHECKPOINT_SETTING) in first


def test_unconfigured_cluster_raises_instead_of_using_local_storage():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(UNCONFIGURED_CLUSTER)
    with pytest.raises(RuntimeError, match="database"):
        Database.of_session(UNCONFIGURED_CLUSTER)


def test_size_estimates_do_not_compound_in_a_loop(spark):
    df = spark.range(100)
    for _ in range(3):
        df = save_and_reload(df.join(df, "id").join(df, "id"))
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B", get_query_plan(df, "cost"))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: 1) == [5, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
