"""Resample a corpus to target domain weights using probabilistic domain labels.

A classifier gives each document a posterior over the domains. Sampling rates are then fitted so that
each domain's expected token count, the sum of ``rate * tokens * posterior``, meets its target.
Only native DataFrame expressions are used, so no Python runs on the executors.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokecast.session import stored

MAX_EXAMPLES = 20_000
WORD_BUCKETS = 2**16

_SMOOTHING_ALPHA = 0.1
_STEPS_PER_CHECKPOINT = 12

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words.

    Attributes:
        domains: Domain names in ascending order.
        log_priors: The log of each domain's share of the examples.
        log_likelihoods: At most ``buckets`` rows of ``bucket`` and one column per domain, named by its index.
        buckets: Number of hash buckets for words.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: DataFrame
    buckets: int


def fit_domain_classifier(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_buckets: int = WORD_BUCKETS,
) -> DomainClassifier:
    """Train a classifier on ``doc_id``, ``text`` and ``domain``, ignoring rows with a null domain.

    About ``max_examples`` rows are sampled by a hash of the id. The sample is stratified with an equal
    quota per domain to counter class imbalance. Priors are computed from all labelled rows.
    """
    rows = labelled_df.select("doc_id", "text", F.col("domain").cast("string")).dropna(
        subset="domain"
    )
    sizes = dict(sorted(rows.groupBy("domain").count().collect()))
    domain_index = (
        F.array_position(
            F.lit(list(sizes)).cast("array<string>"), F.col("domain")
        ).cast("int")
        - 1
    )
    fractions = F.lit(
        [max_examples / len(sizes) / size for size in sizes.values()]
    ).cast("array<double>")
    sample = rows.withColumn("position", domain_index).filter(
        _deterministic_uniform("examples") < F.get(fractions, "position")
    )

    per_bucket = (
        _explode_word_buckets(sample, ["position"], num_buckets)
        .dropna(subset="bucket")
        .groupBy("bucket")
    )
    columns = _domain_index_names(sizes)
    counts = per_bucket.agg(
        F.count("*"),
        *[F.count_if(F.col("position") == int(d)).alias(d) for d in columns],
    )
    counts = stored(counts.select("bucket", *columns), "domain-words")
    num_seen_buckets, *totals = counts.agg(
        F.count("*"), *[F.sum(d) for d in columns]
    ).first()
    # Smooth towards the mean across domains so that unseen words do not favour the smallest domain.
    frequencies = [F.col(d) / (total or 1) for d, total in zip(columns, totals)]
    pooled = counts.select(
        "bucket",
        *columns,
        (_sum_columns(frequencies) / max(len(columns), 1)).alias("pooled"),
    )
    likelihoods = [
        F.log(freq + _SMOOTHING_ALPHA * F.col("pooled")).alias(d)
        for d, freq in zip(columns, frequencies)
    ]
    logger.info("Learnt %d domains from %d word buckets.", len(sizes), num_seen_buckets)
    priors = tuple(math.log(size / sum(sizes.values())) for size in sizes.values())
    return DomainClassifier(
        tuple(sizes), priors, pooled.select("bucket", *likelihoods), num_buckets
    )


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``n_tokens`` (whitespace-separated words) and ``posteriors`` (a map by domain) per ``doc_id``.

    Words are far from independent, so the logits of an n-word document are divided by sqrt(n); otherwise
    nearly every posterior would saturate at 0 or 1. Texts that are null or have no words get the priors.
    Rows with the same id, including null, are treated as one document. Other columns are ignored, and empty
    input returns no rows. Texts of any length are aggregated map-side, so only one narrow row per
    document is shuffled.
    """
    columns = _domain_index_names(classifier.domains)
    words = _explode_word_buckets(docs, ["doc_id"], classifier.buckets)
    doc_log_likelihoods = (
        words.join(F.broadcast(classifier.log_likelihoods), "bucket", "left")
        .groupBy("doc_id")
        .agg(F.count("bucket").alias("n_tokens"), *[F.sum(d).alias(d) for d in columns])
    )
    scale = F.sqrt(F.greatest("n_tokens", F.lit(1)))
    logits = [
        (F.coalesce(d, F.lit(0.0)) + prior) / scale
        for d, prior in zip(columns, classifier.log_priors)
    ]
    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    return (
        doc_log_likelihoods.select(
            "doc_id", "n_tokens", F.array(*logits).cast("array<double>").alias("logits")
        )
        .withColumn("odds", odds)
        .withColumn("total", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .select(
            "doc_id",
            "n_tokens",
            F.map_from_arrays(
                F.lit(list(classifier.domains)).cast("array<string>"),
                F.transform("odds", lambda x: x / F.col("total")),
            ).alias("posteriors"),
        )
    )


def fit_sampling_rates(
    posteriors_df: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    max_steps: int = 1000,
) -> DataFrame:
    """Add a per-document sampling ``rate``, fitted by projected-gradient least squares.

    The loss is the sum over domains of ``(expected - target)**2 / supply``, where ``supply`` is the domain's
    available tokens. With documents weighted by token count, a document's gradient is its posterior times
    the domains' relative errors, and a step size of 1 converges. Each step runs one aggregation and collects
    only the per-domain totals. If the targets are infeasible, the closest fit is returned.

    Args:
        posteriors_df: ``doc_id``, ``n_tokens`` and ``posteriors``. Nulls are treated as 0.
        weights: Target share per domain, on any scale. Unlisted domains have a target of 0.
            The share of a domain without tokens is redistributed; if none has any, all rates are equal.
        total_tokens: Token count of the mixture. Defaults to the corpus size, capped at the largest
            mixture that the scarcest domain allows under ``max_rate``.
        max_rate: Maximum sampling rate per document; 1 allows downsampling only.
        tolerance: Convergence threshold for the error or change in each domain's total, relative to the mixture size.
        max_steps: Maximum number of gradient steps.

    Raises:
        ArithmeticError: If the fit has not converged after ``max_steps``.
    """
    if any(not weight >= 0 for weight in weights.values()) or not max_rate > 0:
        raise ValueError("Weights must not be negative, and max_rate must be positive.")
    tokens = F.coalesce("n_tokens", F.lit(0))
    docs = stored(
        posteriors_df.select("doc_id", tokens.alias("n_tokens"), "posteriors"),
        "memberships",
    )
    by_domain = docs.select("n_tokens", F.explode("posteriors")).groupBy("key")
    supply_df = by_domain.agg(
        F.sum(F.col("n_tokens") * F.col("value")).alias("supply")
    ).filter("supply > 0")
    supply = dict(sorted(supply_df.collect()))
    targets = _compute_token_targets(supply, weights, total_tokens, max_rate)
    if not targets:
        return docs.withColumn("rate", F.lit(min(1.0, max_rate)))

    mixture_size = sum(targets.values())
    initial_rate = min(mixture_size / sum(supply.values()), max_rate)
    shares = F.array(
        *[F.coalesce(F.col("posteriors")[domain], F.lit(0.0)) for domain in supply]
    )
    rates_df = docs.withColumns(
        {"shares": shares, "rate": F.lit(initial_rate), "ahead": F.lit(initial_rate)}
    )
    for step in range(max_steps):
        expected, lookahead = _expected_tokens(rates_df, len(supply))
        max_error = max(
            abs(total - target) for total, target in zip(expected, targets.values())
        )
        max_change = max(
            abs(total - lookahead_total)
            for total, lookahead_total in zip(expected, lookahead)
        )
        if max_error <= tolerance * mixture_size or (
            step > 1 and max_change <= tolerance * mixture_size / 100
        ):
            break
        errors = [
            round((total - targets[domain]) / supply[domain], 9)
            for domain, total in zip(supply, lookahead)
        ]
        rates_df = _gradient_step(
            rates_df, errors, max_rate, momentum=step / (step + 3)
        )
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            rates_df = stored(rates_df, "memberships")
    else:
        raise ArithmeticError(f"The rates have not converged after {max_steps} steps.")
    if max_error > tolerance * mixture_size:
        logger.warning(
            "No rates meet the targets: the closest mixture of %.0f tokens misses one by %.0f.",
            mixture_size,
            max_error,
        )
    return stored(rates_df.drop("shares", "ahead"), "rates")


def with_copy_counts(rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by stochastically rounding ``rate`` with a hash of ``doc_id``, so its expected value is the rate."""
    return rates_df.withColumn(
        "copies", F.floor(F.col("rate") + _deterministic_uniform(f"copies {seed}"))
    )


def sample_mixture(docs: DataFrame, rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of ``docs`` by its sampled copy count. Rows with a null id are dropped."""
    copy_counts = (
        with_copy_counts(rates_df, seed).filter("copies > 0").select("doc_id", "copies")
    )
    packed = docs.select("doc_id", F.struct("*").alias("row")).join(
        copy_counts, "doc_id"
    )
    return packed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _domain_index_names(domains: Sequence[str]) -> list[str]:
    return [str(index) for index in range(len(domains))]


def _sum_columns(terms: list[Column]) -> Column:
    return sum(terms, F.lit(0.0))


def _deterministic_uniform(salt: str) -> Column:
    """Hash ``salt`` and ``doc_id`` to a uniform value in [0, 1), so task retries produce the same sample."""
    return F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(2**40)) / 2**40


def _explode_word_buckets(
    docs: DataFrame, keep_cols: list[str], num_buckets: int
) -> DataFrame:
    """Explode texts into one row per hashed word. Texts without words are kept with a null bucket."""
    words = docs.select(
        *keep_cols, F.explode_outer(F.split("text", r"\s+")).alias("word")
    )
    bucket = F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(num_buckets)))
    return words.select(*keep_cols, bucket.alias("bucket"))


def _compute_token_targets(
    supply: dict[str, float],
    weights: Mapping[str, float],
    total_tokens: float | None,
    max_rate: float,
) -> dict[str, float]:
    total_weight = sum(weights.get(domain, 0) for domain in supply)
    if not total_weight:
        return {}
    shares = {domain: weights.get(domain, 0) / total_weight for domain in supply}
    if total_tokens is None:
        size_limits = (
            max_rate * supply[domain] / share
            for domain, share in shares.items()
            if share
        )
        total_tokens = min(sum(supply.values()), *size_limits)
    return {domain: share * total_tokens for domain, share in shares.items()}


def _expected_tokens(
    rates_df: DataFrame, num_domains: int
) -> tuple[Sequence[float], Sequence[float]]:
    """Return the expected tokens per domain under the current rates and under the momentum lookahead rates."""
    domain_tokens = [
        F.col("n_tokens") * F.col("shares")[index] for index in range(num_domains)
    ]
    totals = rates_df.agg(
        *[
            F.sum(F.col(rate) * tokens)
            for rate in ("rate", "ahead")
            for tokens in domain_tokens
        ]
    ).first()
    return totals[:num_domains], totals[num_domains:]


def _gradient_step(
    rates_df: DataFrame, errors: list[float], max_rate: float, momentum: float
) -> DataFrame:
    """Take one Nesterov-accelerated gradient step, clip the rates to [0, ``max_rate``] and update the lookahead."""
    gradient = _sum_columns(
        [F.col("shares")[index] * error for index, error in enumerate(errors)]
    )
    updated_df = rates_df.withColumn(
        "next",
        F.least(F.greatest(F.col("ahead") - gradient, F.lit(0.0)), F.lit(max_rate)),
    )
    lookahead = F.col("next") + momentum * (F.col("next") - F.col("rate"))
    return updated_df.withColumns({"ahead": lookahead, "rate": F.col("next")}).drop(
        "next"
    )
