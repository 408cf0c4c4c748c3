"""Resample a corpus to match target domain weights, using soft domain memberships.

A classifier assigns each document a posterior over the domains. Projected gradient descent then
fits a sampling rate per document so that each domain's expected token count meets its target.
Everything runs as DataFrame expressions; only a few aggregates per domain reach the driver.
"""

import math
import operator
import warnings
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.documents import (
    WORD,
    join_findings,
    select_with_key,
    checkpoint_frame,
    uniform,
    unpack_row,
)

# Together these cap the size of the broadcast classifier at 32 MB.
N_BUCKETS = 2**16
MAX_DOMAINS = 64

_SMOOTHING = 0.1
_STEPS_PER_CHECKPOINT = 5


class DomainClassifier(NamedTuple):
    """Naive Bayes over hashed words. ``evidence`` holds each bucket's log likelihood ratios."""

    domains: list[str]
    log_priors: list[float]
    evidence: DataFrame


class Memberships(NamedTuple):
    """``rows`` holds each document's ``key``, ``n_tokens`` and ``posteriors`` over ``domains``."""

    domains: list[str]
    rows: DataFrame


def fit_classifier(labelled_docs: DataFrame, domain: Column | str) -> DomainClassifier:
    """Fit a classifier that predicts ``domain`` from ``text``. Skip rows with no domain or words.

    Each domain's word frequencies are smoothed with the overall frequencies, so that an unseen
    word does not give the domain zero probability.
    """
    examples = labelled_docs.select(domain, "text").toDF("domain", "text").dropna()
    counts = checkpoint_frame(
        examples.select(
            F.col("domain").cast("string"), F.posexplode(_words()).alias("at", "word")
        )
        .groupBy("domain", _word_bucket().alias("bucket"))
        .agg(F.count("*").alias("n"), F.count_if(F.col("at") == 0).alias("n_docs"))
    )
    by_domain = counts.groupBy("domain").agg(F.sum("n"), F.sum("n_docs"))
    domain_stats = by_domain.orderBy("domain").limit(MAX_DOMAINS + 1).collect()
    if len(domain_stats) > MAX_DOMAINS:
        raise ValueError(f"at most {MAX_DOMAINS} domains can be mixed")
    n_words = sum(row[1] for row in domain_stats)
    n_docs = sum(row[2] for row in domain_stats)

    def log_ratio(name: str, domain_words: int) -> Column:
        fraction = F.sum(
            F.when(F.col("domain") == name, F.col("n")).otherwise(0)
        ) / F.sum("n")
        return F.log(
            (1 - _SMOOTHING) * fraction * (n_words / domain_words) + _SMOOTHING
        )

    log_ratios = F.array(
        *(log_ratio(name, domain_words) for name, domain_words, _ in domain_stats)
    )
    return DomainClassifier(
        [name for name, _, _ in domain_stats],
        [math.log(domain_docs / n_docs) for _, _, domain_docs in domain_stats],
        counts.groupBy("bucket").agg(log_ratios.alias("log_ratios")),
    )


def predict_memberships(docs: DataFrame, classifier: DomainClassifier) -> Memberships:
    """Predict each row's posteriors, counting words as tokens. Rows with no words get the priors.

    Words are far from independent, so the summed log ratios are divided by the square root of the
    word count. Otherwise even a document split evenly between domains would get a posterior of 1.
    """
    domain_cols = [f"domain_{i}" for i in range(len(classifier.domains))]
    sums = (
        F.sum(F.col("log_ratios")[i]).alias(name) for i, name in enumerate(domain_cols)
    )
    damping = F.sqrt(F.greatest("n_tokens", F.lit(1)))
    logits = (
        log_prior + F.coalesce(name, F.lit(0.0)) / damping
        for name, log_prior in zip(domain_cols, classifier.log_priors, strict=True)
    )
    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    normalizer = F.aggregate("odds", F.lit(0.0), operator.add)
    posteriors_df = (
        select_with_key(docs, "text", F.monotonically_increasing_id().alias("row_no"))
        .select("key", "row_no", F.explode_outer(_words()).alias("word"))
        .withColumn("bucket", F.when(F.col("word").isNotNull(), _word_bucket()))
        .join(F.broadcast(classifier.evidence), "bucket", "left")
        .groupBy("row_no", "key.doc_id", "key.text_hash")
        .agg(F.count("word").alias("n_tokens"), *sums)
        .withColumn("logits", F.array(*logits).cast("ARRAY<DOUBLE>"))
        .withColumn("odds", odds)
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            "n_tokens",
            F.transform("odds", lambda value: value / normalizer).alias("posteriors"),
        )
    )
    return Memberships(classifier.domains, checkpoint_frame(posteriors_df))


def tempered_weights(
    memberships: Memberships, exponent: float = 0.7
) -> dict[str, float]:
    """Weight each domain by ``tokens ** exponent``. Exponents below 1 upsample small domains."""
    totals = _expected_tokens(memberships.rows, len(memberships.domains), F.lit(1.0))
    return {
        name: total**exponent
        for name, total in zip(memberships.domains, totals, strict=True)
    }


def fit_rates(
    memberships: Memberships,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Add a non-negative sampling ``rate`` and ``n_copies``, the stochastically rounded rate.

    ``weights`` splits ``total_tokens`` (default: the corpus size) into per-domain targets. A
    domain's expected token count is sum(rate * tokens * posterior). Accelerated projected gradient
    descent minimises the squared residuals, with one aggregation per step, until they are within
    ``tolerance`` relative to the total. Infeasible targets yield the closest mix and a warning.

    Domains missing from ``weights`` have a target of 0. With no domains or tokens, all rates are 1.
    """
    domains, posteriors_df = memberships
    if unknown := weights.keys() - set(domains):
        raise ValueError(f"the classifier does not know the domains {sorted(unknown)}")
    base_tokens = _expected_tokens(posteriors_df, len(domains), F.lit(1.0))
    if sum(base_tokens) == 0:
        rates = posteriors_df.withColumn("rate", F.lit(1.0))
    elif sum(weights.values()) <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, nor all zero")
    else:
        tokens_per_weight = (total_tokens or sum(base_tokens)) / sum(weights.values())
        targets = [weights.get(name, 0) * tokens_per_weight for name in domains]
        rates = _run_gradient_descent(
            posteriors_df, base_tokens, targets, tolerance * sum(targets), max_steps
        )
    return rates.withColumn(
        "n_copies", F.floor(F.col("rate") + uniform(seed, F.lit("mix"), "key"))
    )


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Resample ``docs`` by emitting each row, unchanged, ``n_copies`` times as set in ``rates``."""
    joined = join_findings(docs, rates.select("key", "n_copies").distinct())
    copies = F.explode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
    return unpack_row(joined.select("row", copies))


def _run_gradient_descent(
    df: DataFrame,
    base_tokens: list[float],
    targets: list[float],
    abs_tol: float,
    max_steps: int,
) -> DataFrame:
    """Fit rates, scaling residuals by original domain size and weighting rates by token count.

    In this metric a step size of 1 is always stable, and hard memberships converge in one step.
    """
    initial_rate = sum(targets) / sum(base_tokens)
    rates = df.withColumns(
        {"rate": F.lit(initial_rate), "last_rate": F.lit(initial_rate)}
    )
    residuals = prev_residuals = [
        initial_rate * size - target
        for size, target in zip(base_tokens, targets, strict=True)
    ]
    for step in range(max_steps):
        if max(map(abs, residuals)) <= abs_tol:
            break
        momentum = step / (step + 3)
        gradients = [
            (residual + momentum * (residual - prev)) / max(size, 1.0)
            for residual, prev, size in zip(
                residuals, prev_residuals, base_tokens, strict=True
            )
        ]
        lookahead = F.col("rate") + momentum * (F.col("rate") - F.col("last_rate"))
        next_rate = F.greatest(
            F.lit(0.0), lookahead - _dot(F.col("posteriors"), gradients)
        )
        rates = rates.withColumns({"rate": next_rate, "last_rate": F.col("rate")})
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            rates = checkpoint_frame(rates)
        totals = _expected_tokens(rates, len(targets), F.col("rate"))
        prev_residuals, residuals = residuals, [*map(operator.sub, totals, targets)]
        if math.dist(residuals, prev_residuals) < abs_tol / 100:
            break
    if (max_residual := max(map(abs, residuals))) > abs_tol:
        warnings.warn(
            f"the closest mix misses a target by {max_residual:.0f} tokens",
            stacklevel=3,
        )
    return rates.drop("last_rate")


def _expected_tokens(df: DataFrame, n_domains: int, rate: Column) -> list[float]:
    sums = (
        F.sum(rate * F.col("n_tokens") * F.col("posteriors")[i])
        for i in range(n_domains)
    )
    return [total or 0.0 for total in df.agg(F.array(*sums)).first()[0]]


def _dot(array: Column, factors: Sequence[float]) -> Column:
    return reduce(operator.add, (array[i] * factor for i, factor in enumerate(factors)))


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(WORD), 0)


def _word_bucket() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(N_BUCKETS))
