"""Compare query results with equivalent DuckDB SQL run on the raw tables."""

import pytest

from greensward.queries import changes, equivalent_sql, quality
from tests.support.compare import assert_rows_match

QUERIES = [
    quality.check_one_to_one,
    quality.duplicate_key_count,
    quality.unmatched_zones,
    quality.describe_numeric,
    quality.extreme_values,
    quality.problem_rows,
    changes.merge_feature_edits,
    changes.stream_survey_upsert,
    changes.stream_park_history,
    changes.stream_edit_activity,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(run, data_dir, model, query):
    statement = getattr(equivalent_sql, query.__name__.upper())
    assert_rows_match(run(query, data_dir), model.sql(statement))
