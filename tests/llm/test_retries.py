"""Jobs whose tasks write files or assign row numbers must be idempotent under task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from greensward.llm import queries


def fail_first_attempts(monkeypatch, marker_dir):
    """Fail each ``mapInArrow`` task once after its work is done, leaving a marker file."""
    map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_and_fail_once(batches):
            yield from func(batches)
            context = TaskContext.get()
            if context.attemptNumber() == 0:
                (marker_dir / str(context.taskAttemptId())).touch()
                raise ConnectionError("The executor is gone")

        return map_in_arrow(df, run_and_fail_once, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize(
    "job",
    [queries.warc_round_trip, queries.token_store_round_trip, queries.packed_sequences],
)
def test_task_retries_are_idempotent(spark, data_dir, monkeypatch, tmp_path, job):
    expected = sorted(job(spark, data_dir).collect())
    fail_first_attempts(monkeypatch, tmp_path)
    assert sorted(job(spark, data_dir).collect()) == expected
    assert any(tmp_path.iterdir())
