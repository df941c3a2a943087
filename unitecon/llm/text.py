"""Words, hashes and Arrow plumbing shared by the corpus operators.

A word is a run of anything but space, tab, line feed, vertical tab, form
feed and carriage return: exactly what ``bytes.split()`` separates. Working on
UTF-8 bytes keeps every other character, whatever it is, inside its word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.sources.workspace import ensure_checkpoint_dir

ship_by_value(__name__)

#: Lower-cases A-Z only; bytes of other letters stay as they are.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: For each byte 0 if it parts words, else 1.
BLANKS = bytes(b not in b" \t\n\x0b\x0c\r" for b in range(256))

#: As BLANKS, but 2 for ASCII punctuation, whose runs are words of their own.
PUNCTUATION = bytes(2 * kind if b < 128 and not chr(b).isalnum() else kind for b, kind in enumerate(BLANKS))

_hash = xxhash.xxh3_64_intdigest


def hash_lines(lines: list[bytes]) -> np.ndarray:
    """64-bit hash of each byte string."""
    return np.fromiter(map(_hash, lines), np.uint64, len(lines))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Bytes hashed at once. Longer texts are cut at the next blank, so that memory
#: does not grow with the text.
PIECE_BYTES = 1 << 18

_BLANK = re.compile(rb"\s")  # the same six bytes that part words

#: Any odd number; its powers tell positions in a word apart.
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _position_powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse."""
    if not _powers or len(_powers[0]) < size:
        count = max(1 << 16, 2 * size)
        steps = [np.full(count, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
        for step in steps:
            step[0] = 1
        _powers[:] = map(np.multiply.accumulate, steps)
    return _powers


def word_hashes(text: bytes | None, kinds: bytes = BLANKS) -> np.ndarray:
    """64-bit hash of each word, in order, with A-Z lower-cased.

    ``kinds`` gives each byte's kind; words are runs of one kind but 0. A word's
    hash is the sum of its bytes times powers of their positions.
    """
    if not text:
        return np.zeros(0, np.uint64)
    if len(text) > PIECE_BYTES:
        cuts = [0]
        while found := _BLANK.search(text, cuts[-1] + PIECE_BYTES):
            cuts.append(found.end())
        if len(cuts) > 1:
            return np.concatenate([_hash_words(text[start:stop], kinds) for start, stop in zip(cuts, [*cuts[1:], len(text)])])
    return _hash_words(text, kinds)


def _hash_words(text: bytes, kinds: bytes) -> np.ndarray:
    if not text:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(text.translate(FOLD), np.uint8)
    powers, inverse = _position_powers(len(codes))
    kind = np.frombuffer(text.translate(kinds), np.uint8)
    starts = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    edges = sums[np.append(starts, len(codes))]
    return mix(((edges[1:] - edges[:-1]) * inverse[starts])[kind[starts] != 0])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])
    return values[starts], np.diff(np.append(starts, len(values)))


def join_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Hash of each row of equally long hash arrays, in order."""
    total: np.ndarray | None = None
    for part in parts:
        total = part if total is None else mix(total) * np.uint64(0x9E3779B97F4A7C15) + part
    return mix(total)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def map_columns(
    rows: DataFrame,
    make: Callable[..., dict[str, object]],
    schema: str,
) -> DataFrame:
    """Replace the columns of ``rows`` batch by batch; ``make(batch)`` returns
    the new ones as arrays or lists."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = make(batch)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in map(made.get, names)], names
                )

    return rows.mapInArrow(run, schema)


def once_per_worker(spark: SparkSession, make: Callable[[object], object], data: object) -> Callable[[], object]:
    """Sends ``data`` to every worker and builds ``make(data)`` there when it is
    first asked for; later tasks of the same worker get the same object."""
    kept = spark.sparkContext.broadcast({"data": data})

    def get() -> object:
        held = kept.value
        if "made" not in held:
            held["made"] = make(held.pop("data"))
        return held["made"]

    return get


@contextmanager
def lent_to_workers(spark: SparkSession, make: Callable[[list], object], rows: Iterable[dict], piece_bytes: int = 8 << 20) -> Iterator[Callable[[], object]]:
    """As ``once_per_worker`` for ``make(list of rows)``, for large data: rows of
    bytes are sent on as they come, so that the driver never holds more than
    ``piece_bytes`` of them, and every copy is given up when the block ends. What
    was computed with them must be materialised by then."""
    pieces, held, size = [], [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row.values() if isinstance(value, (bytes, bytearray)))
        if size >= piece_bytes:
            pieces.append(spark.sparkContext.broadcast({"data": held}))
            held, size = [], 0
    pieces.append(spark.sparkContext.broadcast({"data": held}))

    def get() -> object:
        first = pieces[0].value
        if "made" not in first:
            first["made"] = make([row for piece in pieces for row in piece.value.pop("data")])
        return first["made"]

    try:
        yield get
    finally:
        for piece in pieces:
            piece.destroy()


def unused_name(rows: DataFrame, wish: str) -> str:
    """``wish``, or with underscores if ``rows`` has a column of that name."""
    taken = {name.lower() for name in rows.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def document_key() -> Column:
    """Tells rows apart by id and text, so repeated rows are one document and
    a missing or reused id does not merge different texts."""
    return F.xxhash64("doc_id", "text")


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and read from there.

    Later stages then start from files that outlive any executor.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)
