"""Logistic regression on hashed word n-grams, trained with
follow-the-regularised-leader updates.

Words are runs of letters and digits, or of punctuation, with A-Z lower-cased;
a word that repeats the one before it counts as a repeat mark, so babble is
seen whatever it repeats. Single words and pairs of the whole text are hashed to
a fixed number of columns. Their counts are scaled to length one, which shows
what a text is made of, or only their presence counts, which shows single words
in long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.text import PUNCTUATION, as_bytes, distinct, join_hashes, map_columns, word_hashes

ship_by_value(__name__)

#: Hashed columns; the last weight of a model is its intercept.
COLUMNS = 1 << 18

_REPEAT = np.uint64(1)


def ngram_features(text: bytes | None, presence: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of a text; none for a text without words."""
    words = word_hashes(text, PUNCTUATION)
    if not len(words):
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    marked = words.copy()
    marked[1:][words[1:] == words[:-1]] = _REPEAT
    grams = np.concatenate([marked, join_hashes([marked[:-1], marked[1:]])])
    columns, counts = distinct((grams >> np.uint64(46)).astype(np.int32))
    values = np.ones(len(columns)) if presence else counts / np.sqrt((counts * counts).sum())
    return columns, values.astype(np.float32)


def probability(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def margins(text: bytes | None, weights: np.ndarray, presence: bool = False) -> np.ndarray:
    """Sparse dot product of a text with each model (a column of ``weights``)."""
    columns, values = ngram_features(text, presence)
    return values @ weights[columns] + weights[-1]


@dataclass(frozen=True)
class Training:
    """Limits and rates of a fit. At most about ``rows`` labelled texts are
    used, dealt to tasks of about ``part`` rows whose weights are averaged.
    Each task goes over its rows until it has made ``updates`` of them."""

    rows: int = 16_000
    part: int = 4_000
    updates: int = 8_000
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1e-4
    l2: float = 1e-4
    presence: bool = False


#: For classes that few words give away.
RARE_WORDS = Training(alpha=0.1, l1=3.0, presence=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, how: Training) -> np.ndarray:
    """Weights of one model per column of ``labels``, from per-coordinate updates."""
    models = np.zeros((labels.shape[1], COLUMNS + 1), np.float32)
    for k, model in enumerate(models):
        z, n = np.zeros(COLUMNS + 1), np.zeros(COLUMNS + 1)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - how.l1, 0)
            return -shrunk / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2)

        for _ in range(-(-how.updates // len(rows))):
            for (columns, values), label in zip(rows, labels[:, k]):
                at, x = np.append(columns, COLUMNS), np.append(values, 1.0)
                w = weights(at)
                slope = (probability(w @ x) - label) * x
                grown = n[at] + slope * slope
                z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / how.alpha * w
                n[at] = grown
        model[:] = weights(slice(None))
    return models


def fit(docs: DataFrame, labelled: DataFrame, classes: int, how: Training = Training()) -> np.ndarray:
    """One model per class from ``labelled(doc_id, label)``, label 0 to ``classes`` - 1.

    Only the bounded sample of labelled ids is broadcast. With two classes a
    single model for class 1 is enough and is all that is returned.
    """
    count = labelled.count()
    share = how.rows / max(count, 1)
    parts = max(1, min(count, how.rows) // how.part)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = labelled.where(draw < int(share * 1_000_000)).select(F.col("doc_id").alias("id"), F.col("label").cast("int").alias("label"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select(
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)).alias("part"), F.xxhash64("doc_id").alias("turn"), "label", "text"
    )

    def features(batch: pa.RecordBatch) -> dict[str, object]:
        found = [ngram_features(text, how.presence) for text in as_bytes(batch.column("text"))]
        return {name: batch.column(name) for name in ("part", "turn", "label")} | {
            "columns": pa.array([c for c, _ in found], pa.list_(pa.int32())),
            "amounts": pa.array([v for _, v in found], pa.list_(pa.float32())),
        }

    def train(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("turn")
        labels = part["label"].to_numpy()[:, None] == (np.arange(classes) if classes > 2 else np.array([1]))
        models = follow_the_leader(list(zip(part["columns"], part["amounts"])), labels.astype(float), how)
        return pd.DataFrame({"rows": [len(part)], "weights": [models.tobytes()]})

    rows = map_columns(texts, features, "part bigint, turn bigint, label int, columns array<int>, amounts array<float>")
    fitted = rows.groupBy("part").applyInPandas(train, "rows bigint, weights binary").collect()
    total = np.zeros((classes if classes > 2 else 1, COLUMNS + 1), np.float32)
    for row in fitted:
        total += np.frombuffer(row["weights"], np.float32).reshape(total.shape) * (row["rows"] / sum(r["rows"] for r in fitted))
    return np.ascontiguousarray(total.T)
