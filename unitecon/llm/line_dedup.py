"""Removing lines that many documents share.

Lines are compared by a 64-bit hash of the line with blanks stripped from both
ends and A-Z lower-cased. Hashes are range-partitioned and sorted by document
and position, so a line shared by a third of all documents is spread over as
many tasks as it needs. One streaming pass over each sorted partition counts
first occurrences per document; only lines that reach the limit, or that
continue in a neighbouring partition, leave the pass. The result is a
compressed bitmap of kept lines per document, never text.

Defined cases: a NULL or empty text is one empty line; lines shorter than
``min_chars`` are always kept; repeated rows (same id and text) count as one
document; rows without an id are told apart by their text; an empty table
gives no bitmap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.text import FOLD, as_bytes, document_key, hash_lines, map_columns, materialise, unused_name

ship_by_value(__name__)

_STRIP = b" \t\n\x0b\x0c\r"


def _code_points(line: bytes) -> int:
    return len(line.decode("utf-8", "replace"))


def line_occurrences(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """One row per line of at least ``min_chars`` code points:
    ``doc_id, doc_key, n_lines, position, line`` (its hash)."""

    def lines(batch: pa.RecordBatch) -> dict[str, object]:
        rows, sizes, positions, found = [], [], [], []
        for i, text in enumerate(as_bytes(batch.column("text"))):
            if not text:
                continue
            keys = [line.strip(_STRIP) for line in text.translate(FOLD).split(b"\n")]
            at = [p for p, key in enumerate(keys) if key and (min_chars <= 1 or _code_points(key) >= min_chars)]
            rows += [i] * len(at)
            sizes += [len(keys)] * len(at)
            positions += at
            found += [keys[p] for p in at]
        take = pa.array(rows, pa.int64())
        return {
            "doc_id": batch.column("doc_id").take(take),
            "doc_key": batch.column("doc_key").take(take),
            "n_lines": pa.array(sizes, pa.int32()),
            "position": pa.array(positions, pa.int32()),
            "line": hash_lines(found).view(np.int64),
        }

    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", document_key().alias("doc_key"))
    return map_columns(source, lines, "doc_id bigint, doc_key bigint, n_lines int, position int, line bigint")


def _stream_runs(min_documents: int):
    """Count, along rows sorted by line and document, the documents of each line.

    A run that ends inside its batch below the limit can't be shared widely
    and is dropped here; runs at a batch's edge may go on, so they are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            line, doc = (batch.column(c).to_numpy() for c in ("line", "doc_key"))
            new_line = np.append(True, line[1:] != line[:-1])
            first = np.append(last != (line[0], doc[0]), new_line[1:] | (doc[1:] != doc[:-1]))
            starts = np.flatnonzero(new_line)
            documents = np.add.reduceat(first.astype(np.int64), starts)
            keep = documents >= min_documents
            keep[0] = keep[-1] = True
            last = (line[-1], doc[-1])
            at = pa.array(starts[keep])
            yield pa.RecordBatch.from_arrays(
                [batch.column("line").take(at), pa.array(documents[keep])]
                + [batch.column(c).take(at) for c in ("doc_id", "doc_key", "position")],
                ["line", "documents", "doc_id", "doc_key", "position"],
            )

    return run


def shared_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """``line, documents, first`` of lines found in enough documents; ``first``
    is the place (doc_id, doc_key, position) of the first occurrence."""
    ordered = lines.select("line", "doc_id", "doc_key", "position").repartitionByRange(
        "line", "doc_id", "doc_key"
    ).sortWithinPartitions("line", "doc_id", "doc_key", "position")
    runs = ordered.mapInArrow(
        _stream_runs(min_documents), "line bigint, documents bigint, doc_id bigint, doc_key bigint, position int"
    )
    return (
        runs.groupBy("line")
        .agg(F.sum("documents").alias("documents"), F.min(F.struct("doc_id", "doc_key", "position")).alias("first"))
        .where(F.col("documents") >= min_documents)
    )


def _bitmaps(batch: pa.RecordBatch) -> dict[str, object]:
    maps = []
    for size, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped").to_pylist()):
        keep = np.ones(size, np.uint8)
        keep[dropped] = 0
        maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return {
        "doc_id": batch.column("doc_id"),
        "doc_key": batch.column("doc_key"),
        "n_lines": batch.column("n_lines"),
        "keep": pa.array(maps, pa.binary()),
    }


def line_keep_bitmaps(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 1, keep_first: bool = True
) -> DataFrame:
    """Kept lines of every document that loses any, as a compressed bitmap.

    Lines found in at least ``min_documents`` documents are dropped, except
    their first occurrence (lowest id and position) if ``keep_first``. Returns
    ``doc_id, doc_key, n_lines, keep``; a document without a row keeps all
    its lines. ``document_key`` gives ``doc_key``.
    """
    lines = materialise(line_occurrences(docs, min_chars))
    found = lines.join(shared_lines(lines, min_documents).withColumnRenamed("line", "shared"), F.col("line") == F.col("shared"))
    if keep_first:
        found = found.where(~F.struct("doc_id", "doc_key", "position").eqNullSafe(F.col("first")))
    dropped = found.groupBy("doc_id", "doc_key").agg(
        F.max("n_lines").alias("n_lines"), F.collect_set("position").alias("dropped")
    )
    return map_columns(dropped, _bitmaps, "doc_id bigint, doc_key bigint, n_lines int, keep binary")


def with_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame, name: str = "keep_lines") -> DataFrame:
    """``docs`` with a last column ``name`` (NULL: keep every line), which it must not have yet."""
    own, key, id_ = (unused_name(docs, wish) for wish in ("_own", "_key", "_id"))
    maps = bitmaps.select(F.col("doc_key").alias(key), F.col("doc_id").alias(id_), F.col("keep").alias(name))
    return (
        docs.withColumn(own, document_key())
        .join(maps, (F.col(own) == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(id_)), "left")
        .drop(own, key, id_)
    )


def kept_lines(text: bytes | None, keep: bytes | None) -> tuple[int, int, bytes]:
    """Lines before dropping, lines dropped, and the text that stays."""
    text = text or b""
    if keep is None:
        return text.count(b"\n") + 1, 0, text
    lines = text.split(b"\n")
    kept = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    stay = [lines[i] for i in np.flatnonzero(kept)]
    return len(lines), len(lines) - len(stay), b"\n".join(stay)
