"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of its term weights. All grades share that score and are separated by
ordered thresholds: ``P(grade > k) = sigmoid(score - threshold[k])``.

Terms are words and stems (word prefixes). Words are binary features with no length normalisation, so a
known insult is not diluted in a long text. A stem is included only if it prefixes a minimum fraction of a
passage's words, which matches word forms unseen in training and ignores chance matches in long texts.
Passages are overlapping windows over the whole text, so the cutoff does not grow with text length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokecast.llm.runtime import (
    to_list_array,
    flatten_list_array,
    split_batches_by_size,
    sanitize_text,
)
from spokecast.session import distribute_library, stored

MAX_EXAMPLES = 40_000
REJECT_THRESHOLD = 0.5

_WORD_PATTERN = re.compile(r"\w+")
_SHORTEST_STEM, _LONGEST_STEM = 3, 7
# A stem must prefix at least two of a passage's distinct words, and at least one in this many.
_WORDS_PER_STEM = 100
# With this window size and stride, three forms of a stem within any 200 words always qualify.
_PASSAGE_WORDS, _PASSAGE_STEP = 300, 100
# Critical deviance values for p = 1e-3 and p = 1e-6.
_SIGNIFICANT, _BEYOND_DOUBT = 10.8, 23.9
# In large samples even a small effect is significant, so a term must also double the odds.
_MIN_LOG_ODDS = 0.7
# Convergence tolerance on the largest parameter update, and the iteration limit after which the fit fails.
_TOLERANCE, _MOST_STEPS = 1e-5, 50_000


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal regression model.

    Attributes:
        grades: The severity grades, ascending.
        thresholds: For each grade after the first, the score at which it is reached with probability 0.5, ascending.
        weights: Each term's contribution to the score. Stems end in a hyphen.
    """

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the probability of every grade for each text."""
        vocabulary = set(self.weights)
        prefixes = {term[:_SHORTEST_STEM] for term in vocabulary if term.endswith("-")}
        matched_terms = (
            sorted(vocabulary & extract_terms(text, prefixes)) for text in texts
        )
        scores = np.array(
            [sum(self.weights[term] for term in terms) for terms in matched_terms]
        )
        tail_probs = _sigmoid(
            scores[:, None] - np.array([-np.inf, *self.thresholds, np.inf])
        )
        return tail_probs[:, :-1] - tail_probs[:, 1:]


def extract_terms(text: str, prefixes: set[str] | None = None) -> set[str]:
    """Return the distinct case-folded words and frequent stems, limiting stems to ``prefixes`` if given."""
    words = _WORD_PATTERN.findall(text.casefold())
    terms = set(words)
    candidates = {
        word for word in terms if prefixes is None or word[:_SHORTEST_STEM] in prefixes
    }
    if len(candidates) < 2:
        return terms
    sizes = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    last_start = max(len(words) - _PASSAGE_WORDS, 0)
    for start in (*range(0, last_start, _PASSAGE_STEP), last_start):
        passage = set(words[start : start + _PASSAGE_WORDS])
        stem_counts = Counter(
            [
                word[:size]
                for word in passage & candidates
                for size in sizes
                if len(word) > size
            ]
        )
        min_count = max(2, len(passage) / _WORDS_PER_STEM)
        terms.update(
            [f"{stem}-" for stem, count in stem_counts.items() if count >= min_count]
        )
    return terms


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``grade`` for up to ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``grade``. Null grades are ignored, and each document takes its highest grade.
    """
    grades_df = labels.select("doc_id", F.col("grade").cast("double")).dropna()
    grades_df = grades_df.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched_df = grades_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    # Pre-filter to the low end of the hash range, so the single-task limit receives only about one sample of rows.
    fraction = (1.1 * max_examples + 500) / max(matched_df.count(), 1)
    candidates_df = matched_df.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
    sample_df = candidates_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .select("text", "grade")
    )


def fit_severity_model(examples: DataFrame, penalty: float = 0.5) -> SeverityModel:
    """Fit the model to a bounded DataFrame of ``text`` and ``grade``, e.g. from ``sample_labelled_examples``.

    Spark counts all terms and selects those significantly associated with the higher grades. Only their
    sparse feature matrix is collected to the driver. With no examples or a single grade, the model
    predicts the same grade for every text.

    Args:
        examples: The labelled texts. Null text is treated as empty; rows without a grade are ignored.
        penalty: L1 regularisation strength, in log-likelihood per unit of weight. Keeps most weights at zero.

    Raises:
        ArithmeticError: If the fit does not converge.
    """
    distribute_library(examples.sparkSession)
    valid_df = examples.select(sanitize_text(), F.col("grade").cast("double")).dropna()
    terms_df = stored(
        valid_df.mapInArrow(_extract_batch_terms, "grade double, terms array<string>"),
        "toxicity-examples",
    )
    grade_counts = dict(sorted(terms_df.groupBy("grade").count().collect()))
    if len(grade_counts) < 2:
        return SeverityModel(tuple(grade_counts) or (0.0,), (), {})
    term_stats = _select_significant_terms(terms_df, grade_counts)
    vocabulary = term_stats["term"].combine_chunks()

    def index_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = pc.index_in(pc.list_flatten(batch["terms"]), vocabulary)
            row_indices = (
                pc.list_parent_indices(batch["terms"])
                .filter(columns.is_valid())
                .to_numpy()
            )
            offsets = np.searchsorted(row_indices, np.arange(batch.num_rows + 1))
            yield pa.record_batch(
                {
                    "grade": batch["grade"],
                    "columns": to_list_array(columns.drop_null(), offsets),
                }
            )

    matrix = terms_df.mapInArrow(index_terms, "grade double, columns array<int>")
    matrix = matrix.groupBy("grade", F.sort_array("columns").alias("columns")).count()
    matrix = (
        matrix.withColumn("order", F.xxhash64("grade", "columns"))
        .toArrow()
        .sort_by("order")
    )
    levels = np.searchsorted(list(grade_counts), matrix["grade"].to_numpy())
    fit = partial(
        _maximise_likelihood,
        *flatten_list_array(matrix["columns"]),
        levels,
        matrix["count"].to_numpy(),
    )

    # Insults co-occur, so the penalty shrinks each weight too far to flag a text on its own. Highly significant
    # terms with a nonzero weight are therefore refitted without it, initialised at their log odds ratios.
    weights, _ = fit(np.zeros(len(vocabulary)), penalty)
    unpenalised = (weights > 0) & (term_stats["deviance"].to_numpy() > _BEYOND_DOUBT)
    weights, thresholds = fit(
        np.where(unpenalised, term_stats["log_odds"], weights), penalty * ~unpenalised
    )
    term_weights = {
        term: weight
        for term, weight in zip(vocabulary.to_pylist(), weights.tolist())
        if weight > 0
    }
    return SeverityModel(tuple(grade_counts), tuple(thresholds.tolist()), term_weights)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Score the full ``text`` of every row, including duplicates and null ids, without a shuffle.

    Null and empty texts are scored as having no known terms. Other columns are ignored, and an
    empty input returns no rows.

    Returns:
        ``doc_id``, ``expected_severity``, the most likely ``grade`` (the lowest on a tie),
        ``grade_probabilities`` and ``toxic``: whether the expected severity is at least ``threshold``.
    """
    distribute_library(docs.sparkSession)
    scored_df = docs.select("doc_id", _severity_column(model).alias("severity")).select(
        "doc_id", "severity.*"
    )
    return scored_df.withColumn("toxic", F.col("expected_severity") >= threshold)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, preserving all columns."""
    distribute_library(docs.sparkSession)
    return docs.filter(_severity_column(model).expected_severity < threshold)


def _severity_column(model: SeverityModel) -> Column:
    grades = np.array(model.grades)

    @F.arrow_udf(
        "expected_severity double, grade double, grade_probabilities array<double>"
    )
    def severity(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch([texts], ["text"])], "text")
        probs = np.vstack(
            [model.probabilities(batch["text"].to_pylist()) for batch in batches]
        )
        prob_lists = to_list_array(
            probs.ravel(), np.arange(len(texts) + 1) * len(grades)
        )
        return pa.StructArray.from_arrays(
            [probs @ grades, grades[probs.argmax(axis=1)], prob_lists],
            ["expected_severity", "grade", "grade_probabilities"],
        )

    return severity(sanitize_text())


def _extract_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        terms = pa.array(
            [list(extract_terms(text)) for text in batch["text"].to_pylist()],
            pa.list_(pa.string()),
        )
        yield pa.record_batch([batch["grade"], terms], ["grade", "terms"])


def _select_significant_terms(
    terms_df: DataFrame, grade_counts: dict[float, int]
) -> pa.Table:
    """Return terms significantly overrepresented above the lowest grade, with ``deviance`` and ``log_odds`` ratio."""
    min_grade = min(grade_counts)
    num_examples = sum(grade_counts.values())
    num_harmless = grade_counts[min_grade]
    num_harmful = num_examples - grade_counts[min_grade]
    by_term = terms_df.select("grade", F.explode("terms").alias("term")).groupBy("term")
    counts_df = by_term.agg(
        F.count("*").alias("texts"),
        F.count_if(F.col("grade") > min_grade).alias("harmful"),
    )
    doc_freq = F.col("texts")
    harmful = F.col("harmful")
    harmless = F.col("texts") - F.col("harmful")

    def class_deviance(observed: Column, class_size: int) -> Column:
        return F.coalesce(
            2 * observed * F.log(observed / doc_freq * (num_examples / class_size)),
            F.lit(0.0),
        )

    def log_odds(observed: Column, class_size: int) -> Column:
        return F.log((observed + 0.5) / (class_size - observed + 0.5))

    stats_df = counts_df.filter(harmful / doc_freq > num_harmful / num_examples).select(
        "term",
        (
            class_deviance(harmful, num_harmful)
            + class_deviance(harmless, num_harmless)
        ).alias("deviance"),
        (log_odds(harmful, num_harmful) - log_odds(harmless, num_harmless)).alias(
            "log_odds"
        ),
    )
    significant_df = stats_df.filter(
        (F.col("deviance") > _SIGNIFICANT) & (F.col("log_odds") > _MIN_LOG_ODDS)
    )
    return significant_df.orderBy(F.desc("deviance"), "term").toArrow()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _maximise_likelihood(
    columns: np.ndarray,
    lengths: np.ndarray,
    levels: np.ndarray,
    repeats: np.ndarray,
    start: np.ndarray,
    penalty: float | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonnegative weights and ordered thresholds that maximise the penalised likelihood.

    Uses accelerated projected gradient ascent. Each parameter's step size is the inverse of a bound on
    its curvature, so rare terms converge as fast as common ones.
    """
    rows = np.repeat(np.arange(len(levels)), lengths)
    max_level = levels.max()
    num_terms = len(start)
    level_counts = np.bincount(levels, repeats)
    cdf = np.cumsum(level_counts)[:-1] / repeats.sum()
    row_bound = repeats * (lengths + 2) / 2
    level_bound = np.bincount(levels, row_bound)
    curvature = np.concatenate(
        [
            np.bincount(columns, row_bound[rows], num_terms),
            level_bound[:-1] + level_bound[1:],
        ]
    )

    def gradient(parameters: np.ndarray) -> np.ndarray:
        scores = np.bincount(rows, parameters[columns], len(levels))
        thresholds = np.array(
            [-np.inf, *np.maximum.accumulate(parameters[num_terms:]), np.inf]
        )
        p_at_least = _sigmoid(scores - thresholds[levels])
        p_above = _sigmoid(scores - thresholds[levels + 1])
        # The likelihood factors into p_at_least * (1 - p_above) * (1 - exp(-gap between the two thresholds)).
        grad_gap = level_counts / np.expm1(np.clip(np.diff(thresholds), 0.05, 700))
        grad_lower = (
            np.bincount(levels, repeats * (p_at_least - 1), max_level + 1) - grad_gap
        )
        grad_upper = np.bincount(levels, repeats * p_above, max_level + 1) + grad_gap
        grad_weights = (
            np.bincount(
                columns, (repeats * (1 - p_at_least - p_above))[rows], num_terms
            )
            - penalty
        )
        return np.concatenate([grad_weights, grad_lower[1:] + grad_upper[:-1]])

    current = previous = np.concatenate([start, np.log(cdf / (1 - cdf))])
    for step in range(_MOST_STEPS):
        lookahead = current + step / (step + 3) * (current - previous)
        updated = lookahead + gradient(lookahead) / curvature
        previous = current
        current = np.concatenate(
            [
                np.maximum(updated[:num_terms], 0),
                np.maximum.accumulate(updated[num_terms:]),
            ]
        )
        if np.abs(current - lookahead).max() <= _TOLERANCE:
            return current[:num_terms], current[num_terms:]
    raise ArithmeticError(
        f"The toxicity model has not converged after {_MOST_STEPS} steps."
    )
