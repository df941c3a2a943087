"""Scoring documents for quality with a classifier learnt from labelled rows.

Defined cases: a NULL or empty text gets the model's score for no words; without any labelled row every score is 0.5; labels
that are NULL are not used; repeated rows are scored alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.ngram_model import Training, fit, margins, probability
from unitecon.llm.text import as_bytes, map_columns

ship_by_value(__name__)

#: Documents that score less are rejected.
THRESHOLD = 0.3


def held_out() -> Column:
    """A fifth of all ids, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> np.ndarray:
    """Weights learnt from ``labels(doc_id, quality)`` outside the held-out fifth."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit(docs, known, 2, how)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every document; 1 is best."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batch: pa.RecordBatch) -> dict[str, object]:
        found = [probability(margins(text, model.value)[0]) for text in as_bytes(batch.column("text"))]
        return {"doc_id": batch.column("doc_id"), "score": pa.array(found, pa.float64())}

    return map_columns(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), score, "doc_id bigint, score double")
