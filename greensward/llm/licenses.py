"""Detect licences named or quoted in text using ordered signature rules in pure Spark SQL.

Each text is normalized to one line of lowercase words, so comment markers, punctuation and line
breaks do not affect matching. A keyword prefilter, costing one set lookup per word, selects the
rules to evaluate. Only one small row per document and per match is shuffled.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import Sql, compute_once, extend, summarize
from greensward.llm.license_rules import BASE_PHRASES, CONFIDENCE, RULES, Evidence, Rule
from greensward.llm.tables import prepare_texts

_LOWERCASE_TEXT_EXPR = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_NORMALIZED_TEXT_EXPR = rf"regexp_replace(concat(' ', {_LOWERCASE_TEXT_EXPR}, ' '), r'[\x00-\x2F\x3A-\x60\x7B-\x7F]+', ' ')"
_RULE_SCHEMA = "keyword string, rule int, label string, pattern string, priority int, weight double"


def detect_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per rule match, flagged as ``suppressed`` if another match takes precedence.

    The other columns are ``doc_id``, ``label``, ``rule`` (its index in ``rules``), ``priority``,
    ``confidence``, and the zero-based word offsets ``start`` (inclusive) and ``end`` (exclusive).

    A match is suppressed if it overlaps one of higher priority or is contained in one of equal
    priority. Ties on identical spans go to the earlier rule. Null and empty texts produce no rows.
    IDs follow the package conventions.
    """
    matches = _with_suppression(_find_matches(docs, rules, {})).where(
        "start IS NOT NULL"
    )
    return matches.selectExpr(
        "doc_id",
        "label",
        "rule",
        "priority",
        "weight AS confidence",
        "start",
        "end",
        "suppressed",
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Aggregate ``detect_licenses`` results and base ``phrases`` matches into one row per document.

    ``phrases`` maps lowercase word sequences to labels. Phrase matches are never suppressed.

    ==============================  ========================================================
    ``n_words``                     runs of ASCII letters, digits and non-ASCII characters
    ``n_base``                      number of phrase matches
    ``first_word``, ``last_word``   start offsets of the first and last phrase, or null
    ``base_labels``                 distinct phrase labels, sorted and comma-separated
    ``labels``                      as above, plus the labels of unsuppressed rule matches
    ``score``                       highest confidence among those matches, from 0 to 1
    ==============================  ========================================================

    A null or empty text has no words, empty labels and a score of 0.
    """
    matches = extend(
        _with_suppression(_find_matches(docs, rules, phrases)),
        base_start="IF(priority IS NULL, start, NULL)",
        stands="start IS NOT NULL AND NOT suppressed",
    )

    def collect_labels(condition: Sql) -> Sql:
        return f"array_join(sort_array(collect_set(IF({condition}, label, NULL))), ',')"

    return summarize(
        matches,
        ["doc_id"],
        n_words="max(n_words)",
        n_base="count(base_start)",
        first_word="min(base_start)",
        last_word="max(base_start)",
        base_labels=collect_labels("base_start IS NOT NULL"),
        labels=collect_labels("stands"),
        score="max(IF(stands, weight, 0D))",
    )


def _find_matches(
    docs: DataFrame, rules: Sequence[Rule], phrases: Mapping[str, str]
) -> DataFrame:
    """Return matches with their word spans. Each document also gets a row with a null ``start``."""
    entries = _build_rule_entries(rules, phrases)
    entries_col = F.from_json(
        F.lit(json.dumps(entries)), f"array<struct<{_RULE_SCHEMA}>>"
    )
    rule_lookup = F.broadcast(docs.sparkSession.range(1).select(F.inline(entries_col)))
    keywords_json = json.dumps(sorted({entry["keyword"] for entry in entries}))
    matched_keywords = F.array_intersect(
        "words", F.from_json(F.lit(keywords_json), "array<string>")
    )

    normalized = compute_once(prepare_texts(docs), "line", _NORMALIZED_TEXT_EXPR)
    doc_keywords = compute_once(normalized, "words", "split(line, ' ')").select(
        "doc_id",
        "line",
        F.expr("size(words) - 2L AS n_words"),
        matched_keywords.alias("keywords"),
    )
    segments_expr = (
        "arrays_zip(split(line, pattern), regexp_extract_all(line, pattern, 0))"
    )
    segment_lengths = (
        doc_keywords.withColumn("keyword", F.explode_outer("keywords"))
        .join(rule_lookup, "keyword", "left")
        .selectExpr(
            "* EXCEPT (line)", f"posexplode_outer({segments_expr}) AS (place, piece)"
        )
        .selectExpr(
            "* EXCEPT (keyword, keywords, pattern, piece)",
            "size(split(piece['0'], ' ')) - 2L AS skipped",
            "bigint(array_size(split(piece['1'], ' '))) AS length",
        )
    )
    # Deduplicate, since a rule with several keywords may have run more than once.
    deduplicated = segment_lengths.repartition("doc_id").distinct()
    end_expr = "sum(skipped + length) OVER (PARTITION BY doc_id, rule ORDER BY place)"
    return extend(
        extend(deduplicated, start=f"{end_expr} - length"), end="start + length"
    )


def _with_suppression(matches: DataFrame) -> DataFrame:
    """Add the ``suppressed`` flag using one forward and one backward window over each document's
    matches, which avoids a quadratic pairwise comparison."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    forward_window = (
        f"OVER (PARTITION BY doc_id ORDER BY start, `end` DESC, rule {frame})"
    )
    backward_window = (
        f"OVER (PARTITION BY doc_id ORDER BY start DESC, `end`, rule DESC {frame})"
    )
    cases = (
        f"""WHEN {level} THEN
            max(IF(priority = {level}, `end`, NULL)) {forward_window} >= `end`
            OR max(IF(priority > {level}, `end`, NULL)) {forward_window} > start
            OR min(IF(priority > {level}, start, NULL)) {backward_window} < `end`"""
        for level in map(int, Evidence)
    )
    return extend(
        matches, suppressed=f"coalesce(CASE priority {' '.join(cases)} END, false)"
    )


def _build_rule_entries(
    rules: Sequence[Rule], phrases: Mapping[str, str]
) -> list[dict]:
    """Build one lookup entry per rule and keyword. Each phrase becomes a rule with no priority
    that consumes only its first word, so overlapping occurrences are all matched."""
    rule_specs = [(*rule, CONFIDENCE[rule.evidence]) for rule in rules]
    for phrase, label in phrases.items():
        first, *rest = phrase.split()
        pattern = (
            f"{re.escape(first)}(?= {''.join(f'{re.escape(word)} ' for word in rest)})"
        )
        rule_specs.append((label, first, pattern, None, CONFIDENCE[Evidence.FAMILY]))
    return [
        {
            "keyword": keyword,
            "rule": rule_index,
            "label": label,
            "pattern": f"(?<= )(?:{pattern})(?= )",
            "priority": evidence,
            "weight": confidence,
        }
        for rule_index, (label, keywords, pattern, evidence, confidence) in enumerate(
            rule_specs
        )
        for keyword in keywords.split()
    ]
