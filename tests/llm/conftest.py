from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.compare import get_query_plan


@pytest.fixture(scope="session")
def mixed_texts() -> list[str | None]:
    """Return edge cases, duplicates, one text longer than a batch slice, and regular texts."""
    rng = random.Random(1)
    regular_texts = [random_text(rng, rng.randint(1, 300)) for _ in range(60)]
    return [*EDGE_CASE_TEXTS, "copy me"] + [
        "copy me",
        (random_text(rng, 500) + ".\n") * 900,
        *regular_texts,
    ]


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the query plans of the intermediate tables written during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df, "simple"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
