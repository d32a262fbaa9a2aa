"""Cross-fitting: every row is scored by a model that was trained without it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import Sql, union_all
from greensward.runtime import run_concurrently, materialize

NUM_FOLDS = 5

# MLlib aggregates partitions in completion order, which can change the last digits of a fit.
# Scores are rounded to a precision well above this floating-point noise.
SCORE_DECIMALS = 6

# Fits should stop at their convergence tolerance. Reaching this iteration limit is an error.
MAX_ITERATIONS = 1000


def check_converged(model: Model) -> Model:
    """Return the fitted ``model``, or raise ``ArithmeticError`` if it hit ``MAX_ITERATIONS``."""
    summary = model.summary if getattr(model, "hasSummary", False) else None
    iterations = getattr(summary, "totalIterations", None) or getattr(
        summary, "numIter", 0
    )
    if iterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{type(model).__name__} did not converge in {iterations} iterations"
        )
    return model


def assign_fold(key_cols: Sequence[str]) -> Sql:
    """Return SQL that assigns each row a fold by hashing its key, so it is stable across runs."""
    return f"int(pmod(xxhash64({', '.join(key_cols)}), {NUM_FOLDS}))"


def repartition_deterministically(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition, sort and materialize ``df`` so its layout is independent of input order.

    MLlib seeds its random number generators per partition, so reproducible fits require this.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )


def cross_fit(
    build_dataset: Callable[[int], DataFrame],
    make_estimator: Callable[[], Estimator],
    score: Column,
) -> DataFrame:
    """Add an out-of-fold ``score`` to each row, training on the other folds' labelled rows.

    ``build_dataset(fold)`` returns all rows, with ``fold``, ``label`` and ``features`` columns. The
    features must not leak that fold's labels. The score is null if the training set is empty.
    """

    def score_fold(fold: int) -> DataFrame:
        df = build_dataset(fold)
        held_out = df.where(f"fold = {fold}")
        training = df.where(f"fold != {fold} AND label IS NOT NULL")
        if training.isEmpty():
            return held_out.withColumn("score", F.lit(None).cast("double"))
        predictions = check_converged(make_estimator().fit(training)).transform(
            held_out
        )
        return predictions.select(
            *df.columns, F.round(score, SCORE_DECIMALS).alias("score")
        )

    fold_jobs = (partial(score_fold, fold) for fold in range(NUM_FOLDS))
    return union_all(run_concurrently(build_dataset(0).sparkSession, *fold_jobs)).drop(
        "features"
    )
