"""Token-id files: compressed, checksummed blocks in ascending ``doc_id`` order.

Documents are range-partitioned by id, encoded, and written as one row per
block of about two million ids: the ids as a range-coded payload, and each
document's id and length. A block never splits a document and is coded and
checked on its own, so any block can be read, or written again, alone.

Defined cases: a NULL or empty text is just the end id; rows without a
``doc_id`` come first; repeated rows are written one after the other; an empty
table gives files without blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.bpe import MergingCodec, shared_codec
from unitecon.llm.id_coding import decode_block, encode_block

ship_by_value(__name__)

#: Ids after which a block is closed.
BLOCK = 2_000_000

SCHEMA = "part int, block int, n_ids bigint, doc_ids array<bigint>, sizes array<bigint>, payload binary"


def write_id_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode ``docs(doc_id, text)``, end each with ``end_id`` and write to ``path``."""

    own_codec = shared_codec(docs.sparkSession, tokenizer, MergingCodec)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, number = own_codec(), TaskContext.get().partitionId(), 0
        end = np.uint32(end_id).tobytes()
        docs_in: list[int | None] = []
        ids: list[bytes] = []
        waiting = 0

        def block() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), "<u4")
            values = [part, number, len(flat), docs_in, [len(x) // 4 for x in ids], encode_block(flat, len(codec.token_bytes))]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names)

        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc, own in zip(batch.column("doc_id").to_pylist(), codec.encode_batch(texts)):
                docs_in.append(doc)
                ids.append(own + end)
                waiting += len(own) // 4 + 1
                if waiting >= BLOCK:
                    yield block()
                    docs_in, ids, waiting, number = [], [], 0, number + 1
        if ids:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(blocks, SCHEMA).write.parquet(path)


def read_id_files(spark: SparkSession, path: str, make: Callable[[np.ndarray], object], column: str) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``column`` (name and type) of every document.

    ``make`` turns a document's ids into the column's value. ``start`` counts the
    ids of all documents before: sums per file part, then per block.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    sizes = rows.select("part", "block", "n_ids")
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", F.coalesce(before, F.lit(0)).alias("first"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", "block", F.coalesce(inside, F.lit(0)).alias("inside")).join(parts, "part")
    placed = rows.join(offsets, ["part", "block"]).select((F.col("first") + F.col("inside")).alias("first"), "doc_ids", "sizes", "payload")
    name = column.split()[0]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, docs_in, lengths, payload in zip(*(column.to_pylist() for column in batch.columns)):
                ids, ends = decode_block(payload), np.cumsum(lengths)
                values = [make(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs_in, pa.int64()), pa.array(first + ends - lengths), pa.array(lengths, pa.int64()), pa.array(values)],
                    ["doc_id", "start", "n_tokens", name],
                )

    return placed.mapInArrow(documents, f"doc_id bigint, start bigint, n_tokens bigint, {column}")
