"""Mixing documents so that domains reach target shares of all words.

Few documents have a domain label, and many belong to several domains at once.
A classifier learnt from the labelled table gives every document a posterior
over the domains. Then each document gets a rate, how often it should be used,
such that the expected words of each domain match the targets: nonnegative
least squares by projected gradient steps from rate 1,

    rate <- max(0, rate - sum over domains of posterior * excess / words),

where excess is what the domain has over its target and words what it has at
rate 1. Posteriors sum to one, so a step of this size never overshoots. A step
needs one sum per domain over all documents; rates follow from the posterior
and the short list of past excesses, so no rate is stored or shuffled.

Defined cases: a document without words has rate 1 and adds nothing; repeated
rows are documents of their own with equal rates; an empty table has no rates;
targets are scaled to sum to one.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.ngram_model import RARE_WORDS, Training, fit, margins, probability
from unitecon.llm.text import as_bytes, map_columns, materialise

ship_by_value(__name__)


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], how: Training = RARE_WORDS) -> DataFrame:
    """``doc_id, doc_key, n_words, posterior`` (one share per domain), learnt
    from ``labelled(doc_id, domain)``."""
    place = F.array_position(F.lit(domains), F.col("domain")) - 1
    known = labelled.select("doc_id", place.alias("label")).where("label >= 0")
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, known, len(domains), how))

    def posterior(batch: pa.RecordBatch) -> dict[str, object]:
        texts = as_bytes(batch.column("text"))
        shares = []
        for text in texts:
            found = probability(margins(text, model.value, how.presence))
            found = found if len(domains) > 2 else np.append(1 - found, found)
            shares.append(found / found.sum())
        return {
            "doc_id": batch.column("doc_id"),
            "doc_key": batch.column("doc_key"),
            "n_words": pa.array([len((text or b"").split()) for text in texts], pa.int64()),
            "posterior": pa.array(shares, pa.list_(pa.float64())),
        }

    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    return map_columns(source, posterior, "doc_id bigint, doc_key bigint, n_words bigint, posterior array<double>")


def _rate(steps: list[list[float]], domains: int) -> Column:
    """Rate after the given steps, each a relative excess per domain."""
    if not steps:
        return F.lit(1.0)
    posterior = [F.get("posterior", F.lit(d)) for d in range(domains)]

    def step(rate: Column, excess: Column) -> Column:
        return F.greatest(F.lit(0.0), rate - sum((p * F.get(excess, F.lit(d)) for d, p in enumerate(posterior)), F.lit(0.0)))

    return F.when(F.col("n_words") > 0, F.aggregate(F.lit(steps), F.lit(1.0), step)).otherwise(1.0)


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    how: Training = RARE_WORDS,
    tolerance: float = 2e-3,
    most_steps: int = 50,
) -> DataFrame:
    """``doc_id, doc_key, n_words, posterior, rate`` of every document.

    ``targets`` gives each domain's share of all words used. The total is
    such that the domain with the largest share is used once; scarcer ones may
    get rates over 1. Steps end when every domain is within ``tolerance`` of
    its own target; a warning tells if ``most_steps`` were not enough.
    """
    domains = list(targets)
    known = materialise(domain_posteriors(docs, labelled, domains, how))

    def words(rate: Column) -> np.ndarray:
        sums = [F.sum(rate * F.col("n_words") * F.get("posterior", F.lit(d))) for d in range(len(domains))]
        return np.array([x or 0.0 for x in known.agg(*sums).first()])

    have = words(F.lit(1.0))
    share = np.array([targets[d] for d in domains]) / sum(targets.values())
    total = float(have[share.argmax()] / share.max())
    allowed = tolerance * total * np.where(share > 0, share, share[share > 0].min())
    steps: list[list[float]] = []
    now = have
    while total and (np.abs(now - share * total) > allowed).any():
        if len(steps) == most_steps:
            reached = ", ".join(f"{name} {x:.3%} (target {y:.3%})" for name, x, y in zip(domains, now / total, share))
            warnings.warn(f"Mixing rates miss their targets after {most_steps} steps: {reached}", stacklevel=2)
            break
        steps.append(((now - share * total) / np.maximum(have, 1e-9)).tolist())
        now = words(_rate(steps, len(domains)))
    return known.withColumn("rate", _rate(steps, len(domains)))


def used(rate: Column, key: Column, certain: Column) -> Column:
    """Whether a document is used once: for sure where ``certain`` holds, else
    with the probability of its rate, always the same for the same key."""
    draw = F.pmod(F.xxhash64(key, F.lit("use")), F.lit(1_000_000)) / 1_000_000
    return certain | (draw < rate)
