"""A word-pair language model held in a log-frequency Bloom filter.

Counts of word pairs are stored by magnitude: a pair seen c times is entered
once for each level up to 1 + floor(log2 c). A reader asks for level 1, 2, ...
until one is missing, and so finds the count to within a factor of two at
four to five bytes a pair. Most of them are for level 1, which tells pairs that
occurred from the far more numerous ones that never did. With the exact counts of single words the
probability of word w after word u is

    (pairs(u, w) + weight * base(w)) / (words(u) + weight).

Counting gathers all training texts: tasks sum the pairs of every few million
words, and one task per range of word hashes adds them up and fills its part
of the filter. The log of the formula splits into a term looked up with w and
one looked up with u, so when there is more training text than
``SHARD_BYTES``, texts are scored against one shard of the hash
ranges after another and the parts added; only one shard is ever broadcast.

Defined cases: a NULL or empty text is one end mark; repeated rows count
each time; without training texts every word has the same probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.text import as_bytes, join_hashes, lent_to_workers, map_columns, materialise, mix, word_hashes

ship_by_value(__name__)

#: Training text whose pairs fill one shard of the filter.
SHARD_BYTES = 512 << 20

#: Hash ranges of a shard, counted in parallel.
RANGES = 128

#: Bits asked for level 1; one in 2**FIRST_PROBES absent pairs is taken for
#: present. A word can be followed by any of the vocabulary, so this must stay
#: far below one in all words for probabilities to add up to one.
FIRST_PROBES = 24

#: Bits asked for each higher level; one in 2**PROBES pairs is counted a level too high.
PROBES = 6

#: How many words' worth of evidence the base probability counts for.
WEIGHT = 4.0

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x0E0D)

#: Tokens that a task counts before it sends their pairs on.
_FLUSH = 1_000_000

#: Text scored at once.
_SCORED_BYTES = 1 << 20


def _sorted_counts(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sums = np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts, starts)
    return keys[starts], sums.astype(np.int64)


def _tokens(text: bytes | None) -> np.ndarray:
    return np.append(word_hashes(text), END)


def _pair_keys(tokens: np.ndarray) -> np.ndarray:
    """A key of each token and the one before. It starts with the range of the
    second, so that a pair lies in the range of its last word."""
    before = np.append(END, tokens[:-1])
    return (tokens & _RANGE) | (join_hashes([before, tokens]) & ~_RANGE)


#: Leading bits that give a hash its range.
_RANGE = np.uint64(0xFFFF << 48)


def range_starts(ranges: int) -> np.ndarray:
    """First hash of every range but the lowest."""
    return np.array([i * (1 << 64) // ranges & int(_RANGE) for i in range(1, ranges)], np.uint64)


def count_ngrams(docs: DataFrame, ranges: int) -> DataFrame:
    """Exact counts of words and pairs by hash range, as packed arrays:
    ``range, words, word_counts, pairs, levels, n_tokens, n_words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            held.clear()
            rows = []
            words, word_counts = _sorted_counts(tokens)
            pairs, pair_counts = _sorted_counts(_pair_keys(tokens))  # every text ends with END
            edges = range_starts(ranges)
            at_word = [0, *np.searchsorted(words, edges), len(words)]
            at_pair = [0, *np.searchsorted(pairs, edges), len(pairs)]
            for i in range(ranges):
                w, p = slice(at_word[i], at_word[i + 1]), slice(at_pair[i], at_pair[i + 1])
                rows.append((i, words[w].tobytes(), word_counts[w].astype("<u4").tobytes(), pairs[p].tobytes(), pair_counts[p].astype("<u4").tobytes()))
            names = ["range", "words", "word_counts", "pairs", "pair_counts"]
            kinds = [pa.int32()] + [pa.binary()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for text in as_bytes(batch.column("text")):
                held.append(_tokens(text))
                size += len(held[-1])
                if size >= _FLUSH:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        join = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
        words, word_counts = _sorted_counts(join("words", "<u8"), join("word_counts", "<u4").astype(np.int64))
        pairs, pair_counts = _sorted_counts(join("pairs", "<u8"), join("pair_counts", "<u4").astype(np.int64))
        return pd.DataFrame(
            {
                "range": [key[0]], "words": [words.tobytes()], "word_counts": [word_counts.tobytes()],
                "filter": [fill_filter(pairs, 1 + np.log2(pair_counts).astype(np.int64))],
                "n_tokens": [int(word_counts.sum())], "n_words": [len(words)],
            }
        )

    parts = docs.select("text").mapInArrow(count, "range int, words binary, word_counts binary, pairs binary, pair_counts binary")
    return parts.groupBy("range").applyInPandas(
        add_up, "range int, words binary, word_counts binary, filter binary, n_tokens bigint, n_words bigint"
    )


def _probes(level: int) -> range:
    return range(FIRST_PROBES if level == 1 else PROBES)


def _bits(keys: np.ndarray, level: int, probe: int, size: np.ndarray | int) -> np.ndarray:
    """Bit asked by one probe for a level of each key."""
    seed = np.uint64((level * FIRST_PROBES + probe + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return ((mix(keys ^ seed) >> np.uint64(32)) * size) >> np.uint64(32)


def fill_filter(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """Bloom filter with levels 1 to ``levels`` of each key."""
    entries = len(keys) * FIRST_PROBES + int((levels - 1).sum()) * PROBES
    size = np.uint64(8 * max(8, int(entries * 1.4427 / 8)))
    bits = np.zeros(int(size), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        there = keys[levels >= level]
        for probe in _probes(level):
            bits[_bits(there, level, probe, size)] = True
    return np.packbits(bits).tobytes()


class Shard:
    """Counts and filter parts of neighbouring hash ranges, ready for look-ups."""

    def __init__(self, rows: list, ranges: int) -> None:
        rows = sorted(rows, key=lambda row: row["range"])
        sizes = np.array([len(row["filter"]) for row in rows], np.int64)
        take = lambda name, kind: np.frombuffer(b"".join([row.pop(name) for row in rows]), kind)  # frees the rows' own bytes
        self.words, self.counts, self.filter = take("words", "<u8"), take("word_counts", "<i8"), take("filter", np.uint8)
        starts = np.append(np.uint64(0), range_starts(ranges))
        held = [row["range"] for row in rows] or [0]
        self.edges, self.low = starts[held[1:]], starts[held[0] // RANGES * RANGES]
        after = (held[0] // RANGES + 1) * RANGES
        self.high = starts[after] if after < ranges else None
        self.first, self.bits = 8 * (np.cumsum(sizes) - sizes), (8 * sizes).astype(np.uint64)

    def holds(self, tokens: np.ndarray) -> np.ndarray:
        at = tokens & _RANGE
        return (at >= self.low) & (True if self.high is None else at < self.high)

    def count_words(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.counts[at], 0)

    def count_pairs(self, keys: np.ndarray) -> np.ndarray:
        """About how often each pair occurred: the middle of its level."""
        found, open_, level = np.zeros(len(keys)), np.arange(len(keys)), 1
        if not len(self.filter):
            return found
        part = np.searchsorted(self.edges, keys & _RANGE, "right")
        while len(open_) and level < 64:
            for probe in _probes(level):
                if len(open_):
                    own = part[open_]
                    bit = _bits(keys[open_], level, probe, self.bits[own]).astype(np.int64) + self.first[own]
                    open_ = open_[(self.filter[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1]
            found[open_] = 1.0 if level == 1 else 1.5 * 2 ** (level - 1) - 0.5
            level += 1
        return found


def score_texts(docs: DataFrame, training: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under the model of ``training``:
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``."""
    spark = docs.sparkSession
    volume = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + volume // SHARD_BYTES
    ranges = RANGES * shards
    model = materialise(count_ngrams(training, ranges))
    total, kinds = model.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    floor, all_ = 0.5, total + 0.5 * (kinds + 1)

    def scores(number: int) -> DataFrame:
        rows = model.where(F.col("range").between(number * RANGES, (number + 1) * RANGES - 1))

        def score(own_shard: Callable[[], Shard], batch: pa.RecordBatch) -> dict[str, object]:
            texts = as_bytes(batch.column("text"))
            made = [_score_some(some, own_shard(), floor, all_) for some in _portions(texts)]
            sizes, known, base, full = map(np.concatenate, zip(*made))
            return {
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "doc_key": batch.column("doc_key"),
                "n_tokens": sizes, "n_known": known,
                "base_score": base, "score": full,
            }

        source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out.alias("held_out"), F.xxhash64("doc_id", "text").alias("doc_key"), "text")
        schema = "doc_id bigint, held_out boolean, doc_key bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        with lent_to_workers(spark, lambda rows: Shard(rows, ranges), (row.asDict() for row in rows.toLocalIterator())) as own_shard:
            return materialise(map_columns(source, partial(score, own_shard), schema))

    found = scores(0)
    if shards > 1:
        for number in range(1, shards):
            found = found.union(scores(number))
        # Repeated rows share a key, so their sums are over all copies.
        copies = F.count("*") / shards
        sums = [(F.sum(name) / copies).alias(name) for name in ("n_known", "base_score", "score")]
        found = found.groupBy("doc_id", "held_out", "doc_key").agg(F.first("n_tokens").alias("n_tokens"), *sums, copies.cast("int").alias("copies"))
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).withColumn("n_known", F.col("n_known").cast("bigint"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


def _portions(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """Neighbouring texts of about ``_SCORED_BYTES`` together."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or b"") + 100
        if size >= _SCORED_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _score_some(texts: list[bytes | None], shard: Shard, floor: float, all_: float) -> list[np.ndarray]:
    """Tokens, known tokens, base score and score of texts, as far as the shard knows."""
    each = [_tokens(text) for text in texts]
    tokens, sizes = np.concatenate(each), np.array([len(own) for own in each])
    keys = _pair_keys(tokens)  # every text ends with END
    own = shard.holds(tokens)
    counts, known = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
    counts[own] = shard.count_words(tokens[own])
    known[own] = counts[own] > 0
    base = (counts[own] + floor) / all_
    base_logs, logs = np.zeros(len(tokens)), np.zeros(len(tokens))
    base_logs[own] = np.log10(base)
    context, uses = np.roll(own, 1), np.roll(counts, 1)  # of the token before
    possible = own & (counts > 0) & (~context | (uses > 0))  # no pair has an unknown word
    pairs = np.zeros(len(tokens))
    pairs[possible] = shard.count_pairs(keys[possible])
    logs[own] = np.log10(pairs[own] + WEIGHT * base)
    logs[context] -= np.log10(uses[context] + WEIGHT)
    starts = np.cumsum(sizes) - sizes
    return [sizes, *(np.add.reduceat(values, starts) for values in (known, base_logs, logs))]
