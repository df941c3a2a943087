"""Finds stretches of words that repeat with a period, and collapses them.

A run is a stretch of words with smallest period q that spans at least four
periods and six words and that no neighbouring word extends. Each of its words
occurs at least four times in it. So words that occur less often within a
segment are in no run: they split the segment, and the parts are judged again
by their own counts until none changes. What survives is scanned lag by lag.

Long lags are scanned by octaves. A run with a period from P to 2P holds a
multiple of P from which 2P words recur one period later, so only those places
are compared, by window hashes that an exact comparison confirms. A text of n
words takes about n log n steps, however long its periods.

Defined cases: a NULL, empty or blank text has no runs and collapses to an
empty text; overlapping runs are all returned; words are compared exactly, by
their bytes; repeated rows are treated alike.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.text import as_bytes, map_columns, mix

ship_by_value(__name__)

#: Periods that a run spans at least, and words that it has at least.
REPEATS = 4
LEAST_WORDS = 6

#: Lags below this are each compared over the whole segment.
_SHORT = 16
_BASE = 0x9E3779B97F4A7C15


def _numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """``start, end`` of the segments in which every word is frequent enough."""
    at = np.arange(len(words))
    while len(at) >= LEAST_WORDS:
        segment = np.concatenate(([0], np.cumsum(np.diff(at) > 1)))
        _, which, counts = np.unique(segment * (len(words) + 1) + words[at], return_inverse=True, return_counts=True)
        frequent = (counts[which] >= REPEATS) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        if frequent.all():
            edges = np.flatnonzero(np.diff(at) > 1) + 1
            return [(int(part[0]), int(part[-1]) + 1) for part in np.split(at, edges)]
        at = at[frequent]
    return []


def _same_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays agree, read in growing pieces."""
    size, done, piece = min(len(left), len(right)), 0, 64
    while done < size:
        end = min(done + piece, size)
        differ = left[done:end] != right[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, piece = end, piece * 2
    return size


def _short_lags(words: np.ndarray, found: dict[tuple[int, int], int]) -> None:
    for lag in range(1, min(_SHORT, len(words) // REPEATS + 1)):
        same = np.concatenate(([False], words[lag:] == words[:-lag], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2] + lag
        for i in np.flatnonzero(ends - starts >= max(LEAST_WORDS, REPEATS * lag)):
            found.setdefault((int(starts[i]), int(ends[i])), lag)


def _long_lags(words: np.ndarray, octave: int, sums: np.ndarray, inverse: np.ndarray, found: dict[tuple[int, int], int]) -> None:
    """Adds runs whose period is from ``octave`` to twice that."""
    window = 2 * octave
    hashes = (sums[window:] - sums[:-window]) * inverse[: len(sums) - window]
    rows = -(-len(hashes) // octave)
    grid = np.concatenate([hashes, np.zeros(rows * octave - len(hashes), np.uint64)]).reshape(rows, octave)
    matches = grid[1:] == grid[:-1, :1]
    covered: dict[int, int] = {}
    for row in np.flatnonzero(matches.any(axis=1)):
        at = int(row) * octave
        for lag in np.flatnonzero(matches[row]) + octave:
            lag = int(lag)
            if covered.get(lag, 0) >= at + lag + window:
                break
            ahead = _same_ahead(words[at:], words[at + lag :])
            if ahead < window:
                continue  # unequal words with equal hashes
            start = at - _same_ahead(words[:at][::-1], words[: at + lag][::-1])
            end = covered[lag] = at + lag + ahead
            if end - start >= REPEATS * lag:
                found.setdefault((start, end), lag)
            break  # a longer lag that fits here too is not the smallest period


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in an array of word numbers.

    Shorter lags come first, so a stretch found again at a multiple of its
    period keeps the smallest one.
    """
    runs = []
    for start, end in surviving_segments(words):
        part = words[start:end]
        found: dict[tuple[int, int], int] = {}
        _short_lags(part, found)
        if len(part) >= REPEATS * _SHORT:
            steps = np.full((2, len(part)), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            steps[:, 0] = 1
            powers, inverse = np.multiply.accumulate(steps, axis=1)
            sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(part.astype(np.uint64) + np.uint64(1)) * powers)))
            octave = _SHORT
            while REPEATS * octave <= len(part):
                _long_lags(part, octave, sums, inverse, found)
                octave *= 2
        runs += [(start + first, last - first, lag) for (first, last), lag in found.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(text: bytes | None) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs, and the words left when each run keeps its first
    period, joined by single spaces."""
    words = (text or b"").split()
    runs = find_runs(_numbered(words)) if len(words) >= LEAST_WORDS else []
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        return len(words), runs, b" ".join([words[i] for i in kept])
    return len(words), runs, b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every document.

    ``runs`` holds ``start, length, period`` in words, by start, then period.
    """

    def judge(batch: pa.RecordBatch) -> dict[str, object]:
        sizes, runs, texts = zip(*map(collapse, as_bytes(batch.column("text"))))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        named = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
        return {
            "doc_id": batch.column("doc_id"),
            "n_words": np.array(sizes),
            "runs": pa.array(named, kind),
            "collapsed": pa.array(texts, pa.binary()).cast(pa.string()),
        }

    schema = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    # map_columns splits a schema at ", ", which the struct type avoids.
    return map_columns(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), judge, schema)
