"""Toxicity scoring using the expected grade from a bag-of-words ordinal regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import number, summarize
from greensward.llm import arrays
from greensward.llm.ordinal import SparseRows, fit_ordinal, grade_probabilities
from greensward.llm.tables import sample_per_group, sanitize_text, prepare_texts
from greensward.runtime import save_and_reload

_STEM_LENGTH = 5
_MAX_WORD_LENGTH = 40

# With thousands of terms tested, trend z-scores this large occur by chance.
_NOISE_Z_SCORE = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal regression model over ``log2(1 + count)`` term frequencies.

    ``terms`` holds words, and stems ending in ``*``. Weights are non-negative and features are not
    normalized by text length, so adding benign words cannot lower the score.
    """

    terms: tuple[str, ...]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: str | Column, min_severity: float = 0.5) -> Column:
        """Score each text as a struct of ``severity``, ``grade``, ``toxic`` and ``probabilities``.

        ``severity`` is the expected grade and ``grade`` is the most likely one. A text is ``toxic``
        if its severity is at least ``min_severity`` and it contains a model term. Null and empty
        texts are therefore never toxic, and get the baseline severity of a text with no matches.
        """

        def assess_batch(texts: pa.Array) -> pa.Array:
            scores = [
                self._evidence(texts[chunk])
                for chunk in arrays.slice_by_text_bytes(texts)
            ]
            return self._verdicts(np.concatenate(scores), min_severity)

        schema = (
            "severity double, grade long, toxic boolean, probabilities array<double>"
        )
        return F.arrow_udf(assess_batch, schema)(sanitize_text(text))

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        vocabulary = pa.array(self.terms, pa.string())

        def lookup_term_ids(tokens: pa.Array) -> pa.ListArray:
            terms = _extract_terms(tokens)
            columns = pc.index_in(terms.flatten(), value_set=vocabulary)
            parent_indices = (
                terms.value_parent_indices().filter(columns.is_valid()).to_numpy()
            )
            return arrays.as_lists(
                columns.drop_null(), np.bincount(parent_indices, minlength=len(tokens))
            )

        term_ids = arrays.flat_map_distinct(
            pc.ascii_split_whitespace(texts), lookup_term_ids
        )
        rows, columns, counts = arrays.frequencies(term_ids)
        shape = len(texts), len(self.terms)
        return SparseRows(rows, columns.to_numpy(), np.log2(1 + counts), shape).times(
            self.weights
        )

    def _verdicts(self, scores: np.ndarray, min_severity: float) -> pa.StructArray:
        probabilities = grade_probabilities(scores, self.thresholds)
        severity = probabilities @ self.grades
        list_sizes = np.full(len(scores), len(self.grades))
        predictions = {
            "severity": severity,
            "grade": self.grades[probabilities.argmax(axis=1)],
            "toxic": (severity >= min_severity) & (scores > 0),
            "probabilities": arrays.as_lists(probabilities.ravel(), list_sizes),
        }
        return pa.record_batch(predictions).to_struct_array()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    rows_per_grade: int = 10_000,
    max_terms: int = 1024,
) -> ToxicityModel:
    """Fit a model on documents with an integer ``grade_col`` in ``labels``; higher is more toxic.

    Training uses a stratified sample of at most ``rows_per_grade`` times the number of grades,
    selected by ID hash and reweighted to the original grade distribution. Spark counts terms and
    selects the ``max_terms`` most positively associated with the grade, which bounds the feature
    matrix. Terms with weaker trends are penalised more heavily (adaptive lasso; Zou, 2006).

    Null grades are ignored, and the highest grade is used if a document has several. With fewer
    than two distinct grades, the model has no terms and never flags a text as toxic.
    """
    texts = prepare_texts(docs)
    doc_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(grade_col).cast("long").alias("grade"))
        .dropna()
    )
    doc_grades = save_and_reload(doc_grades.join(texts, "doc_id", "left_semi"))
    sample_df = sample_per_group(doc_grades, "grade", rows_per_grade)
    sample = sample_df.toArrow().sort_by("doc_id")
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return ToxicityModel((), np.empty(0), np.append(grades, 0)[:1], np.empty(0))

    term_counts = save_and_reload(
        texts.join(sample_df, "doc_id").mapInArrow(
            _count_terms, "doc_id long, grade long, term string, count long"
        )
    )
    terms, z_scores = _select_terms_by_trend(term_counts, grades[ranks], max_terms)
    matrix = _build_term_matrix(term_counts, sample["doc_id"].to_numpy(), terms)
    grade_counts = dict(doc_grades.groupBy("grade").count().collect())
    sample_weights = ([grade_counts[grade] for grade in grades] / np.bincount(ranks))[
        ranks
    ]
    penalties = (_NOISE_Z_SCORE / z_scores) ** 4
    weights, thresholds = fit_ordinal(
        matrix, ranks, sample_weights / sample_weights.mean(), penalties
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(terms[column] for column in nonzero), weights[nonzero], grades, thresholds
    )


def _select_terms_by_trend(
    term_counts: DataFrame, grades: np.ndarray, max_terms: int
) -> tuple[list, np.ndarray]:
    """Return the terms most overrepresented above any grade cutoff, and their z-scores."""

    def z_score_sql(cutoff: int) -> str:
        base_rate = number((grades > cutoff).mean())
        variance = f"{base_rate} * (1 - {base_rate}) * count(*) * (1 - count(*) / {len(grades) + 1})"
        return (
            f"(count_if(grade > {cutoff}) - count(*) * {base_rate}) / sqrt({variance})"
        )

    max_z_score = (
        f"array_max(array({', '.join(map(z_score_sql, np.unique(grades)[:-1]))}))"
    )
    trends = summarize(term_counts, ["term"], n="count(*)", trend=max_z_score)
    top_terms = (
        trends.where("n > 1 AND trend > 1")
        .orderBy(F.desc("trend"), "term")
        .take(max_terms)
    )
    return [row.term for row in top_terms], np.array([row.trend for row in top_terms])


def _build_term_matrix(
    term_counts: DataFrame, doc_ids: np.ndarray, terms: list[str]
) -> SparseRows:
    """Build a sparse document-term matrix with ``doc_ids`` as rows and ``terms`` as columns."""
    vocabulary = pa.table(
        {"term": pa.array(terms, pa.string()), "column": np.arange(len(terms))}
    )
    cells = term_counts.join(
        F.broadcast(term_counts.sparkSession.createDataFrame(vocabulary)), "term"
    )
    cells_sql = "sort_array(collect_list((int(column), float(log2(1 + count)))))"
    rows = summarize(cells, ["doc_id"], cells=cells_sql).toArrow().sort_by("doc_id")
    cell_lists = rows["cells"].combine_chunks()
    row_indices = np.searchsorted(doc_ids, rows["doc_id"].to_numpy()).repeat(
        arrays.list_lengths(cell_lists)
    )
    column_indices, values = (
        field.to_numpy() for field in cell_lists.flatten().flatten()
    )
    return SparseRows(row_indices, column_indices, values, (len(doc_ids), len(terms)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        doc_terms = arrays.flat_map_distinct(
            pc.ascii_split_whitespace(batch["text"]), _extract_terms
        )
        rows, terms, counts = arrays.frequencies(doc_terms)
        doc_grades = batch.select(["doc_id", "grade"]).take(rows)
        yield doc_grades.append_column("term", terms).append_column(
            "count", pa.array(counts)
        )


def _extract_terms(tokens: pa.Array) -> pa.ListArray:
    """Extract lowercase words, plus stems of longer words, from each whitespace-delimited token."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    words = word_lists.flatten()
    parent_indices = word_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    word_mask = (lengths > 0) & (lengths <= _MAX_WORD_LENGTH)
    stem_mask = lengths > _STEM_LENGTH
    stems = pc.utf8_slice_codeunits(words.filter(stem_mask), 0, _STEM_LENGTH)
    terms = pa.concat_arrays(
        [words.filter(word_mask), pc.binary_join_element_wise(stems, "*", "")]
    )
    parent_indices = np.concatenate(
        [parent_indices[word_mask], parent_indices[stem_mask]]
    )
    grouped_terms = terms.take(np.argsort(parent_indices, kind="stable"))
    return arrays.as_lists(
        grouped_terms, np.bincount(parent_indices, minlength=len(tokens))
    )
