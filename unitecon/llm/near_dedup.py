"""Near-duplicate documents by MinHash bands and odd sketches.

1. Every text becomes the set of its distinct word shingles (64-bit hashes).
   Equal sets form one class, represented by its smallest id, so copies are
   never compared with each other.
2. 512 MinHash samples of a set are folded into an odd sketch: sample i flips
   one of 2,048 parity bits. Two sketches differ in few bits exactly if the
   sets are very similar, so the population count of their XOR estimates high
   similarities closely. The first 100 samples also give 20 band keys of five;
   sets at the default threshold share a band with probability 0.99999.
3. In each band's bucket, every class is compared with one hub, the member
   that shares most buckets with others. Links are confirmed on the full
   sets and their components found. That settles nearly all of a large group
   with one comparison each.
4. What is left are classes of one bucket in different components. Those
   whose sketches allow a link (4 standard deviations wide) are confirmed on
   the full sets too, and the components joined.

Defined cases: a NULL or empty text has an empty set and no links; a text
with fewer words than a shingle is one shingle; repeated rows of an id count
once, by their smallest set hash; rows without an id are left out of the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.components import connected_components
from unitecon.llm.text import as_bytes, distinct, join_hashes, map_columns, materialise, mix, word_hashes

ship_by_value(__name__)


@dataclass(frozen=True)
class Sketch:
    """Sizes of the MinHash sample, its bands and the parity bitmap."""

    samples: int = 512
    bands: int = 20
    rows: int = 5
    words: int = 32  # of 64 bits

    def multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        seeds = mix(np.arange(1, 2 * self.samples + 1, dtype=np.uint64)).astype(np.uint32)
        return seeds[: self.samples] | np.uint32(1), seeds[self.samples :]

    def most_differing_bits(self, similarity: float) -> int:
        """Bits in which sketches of sets this similar differ at most, but for
        4 standard deviations."""
        bits = 64 * self.words
        differ = self.samples * (1 - similarity)
        shrink = exp(-4 * differ / bits)
        mean = bits / 2 * (1 - shrink)
        spread = sqrt(differ * similarity * (2 * shrink) ** 2 + bits / 4 * (1 - shrink**2) - bits * differ / bits * shrink**2)
        return int(mean + 4 * spread) + 1


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words."""
    words = word_hashes(text)
    if not len(words):
        return words
    if len(words) < size:
        return join_hashes([words[i : i + 1] for i in range(len(words))])
    return distinct(join_hashes([words[i : len(words) - size + 1 + i] for i in range(size)]))[0]


def _minhashes(shingles: np.ndarray, times: np.ndarray, plus: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the random permutations."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(times), np.uint32(0xFFFFFFFF))
    for at in range(0, len(low), 256):
        part = low[at : at + 256]
        np.minimum(best, (part[:, None] * times + plus).min(axis=0), out=best)
    return best


def signatures(docs: DataFrame, size: int, sketch: Sketch) -> DataFrame:
    """``doc_id, n_shingles, same (set hash), bands, odd`` of every document."""
    times, plus = sketch.multipliers()
    cut = sketch.bands * sketch.rows
    order = np.arange(sketch.samples, dtype=np.uint64) << np.uint64(32)
    band = np.arange(sketch.bands, dtype=np.uint64)

    def sign(batch: pa.RecordBatch) -> dict[str, object]:
        counts, same, bands, odd = [], [], [], []
        for text in as_bytes(batch.column("text")):
            shingles = shingle_set(text, size)
            counts.append(len(shingles))
            if not len(shingles):
                same.append(None), bands.append(None), odd.append(None)
                continue
            least = _minhashes(shingles, times, plus).astype(np.uint64)
            keys = join_hashes([band, *least[:cut].reshape(sketch.bands, sketch.rows).T])
            flips = np.bincount((mix(least | order) % np.uint64(64 * sketch.words)).astype(np.int64), minlength=64 * sketch.words)
            same.append(int(join_hashes([np.uint64([len(shingles)]), np.uint64([shingles.sum()]), np.uint64([np.bitwise_xor.reduce(mix(shingles))])]).view(np.int64)[0]))
            bands.append(keys.view(np.int64))
            odd.append(np.packbits((flips & 1).astype(np.uint8)).view(np.int64))
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(counts, pa.int64()),
            "same": pa.array(same, pa.int64()),
            "bands": pa.array(bands, pa.list_(pa.int64())),
            "odd": pa.array(odd, pa.list_(pa.int64())),
        }

    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_columns(source, sign, "doc_id bigint, n_shingles bigint, same bigint, bands array<bigint>, odd array<bigint>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of the given documents, for exact comparisons."""

    def sets(batch: pa.RecordBatch) -> dict[str, object]:
        found = [shingle_set(text, size).view(np.int64) for text in as_bytes(batch.column("text"))]
        return {"node": batch.column("node"), "shingles": pa.array(found, pa.list_(pa.int64()))}

    return map_columns(docs, sets, "node bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b")).cast("bigint")
    return (
        pairs.join(one, "a")
        .join(two, "b")
        .withColumn("both", both)
        .where(100 * F.col("both") >= percent * (F.size("set_a") + F.size("set_b") - F.col("both")))
        .select("a", "b")
    )


def _differing_bits(words: int) -> Column:
    """Population count of the XOR of two odd sketches."""
    bits = [F.bit_count(F.get("x.odd", F.lit(i)).bitwiseXOR(F.get("y.odd", F.lit(i)))) for i in range(words)]
    return reduce(lambda a, b: a + b, bits)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, sketch: Sketch = Sketch()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` are linked; ``component_id`` is the smallest id that can be
    reached over links, and only the document with that id is ``kept``.
    """
    signed = materialise(signatures(docs.where("doc_id is not null"), shingle_words, sketch))
    classes = signed.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("odd").alias("odd")
    )
    classes = materialise(classes)

    members = classes.select("node", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialise(members.join(crowded, "band"))
    # The hub of a bucket is the member that meets most others over all bands.
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = members.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", -F.col("node"))).alias("hub"))
    star = (
        members.join(hubs.select("band", (-F.col("hub.col2")).alias("a")), "band")
        .select("a", F.col("node").alias("b"))
        .where("a <> b")
        .distinct()
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").join(
        members.select("node").distinct(), "node", "left_semi"
    )
    sets = materialise(_sets(texts, shingle_words).dropDuplicates(["node"]))
    links = materialise(_confirmed(star, sets, percent))
    found = connected_components(links)

    # Classes of one bucket that no hub has joined.
    labelled = members.select("node", "band").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rest = labelled.join(mixed.select("band"), "band").join(classes.select("node", "n", "bands", "odd"), "node")
    x, y = rest.alias("x"), rest.alias("y")
    first_band = F.get(F.filter(F.zip_with("x.bands", "y.bands", lambda a, b: F.when(a == b, a)), lambda k: k.isNotNull()), F.lit(0))
    open_pairs = x.join(
        y,
        (F.col("x.band") == F.col("y.band"))
        & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.component") != F.col("y.component"))
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & (_differing_bits(sketch.words) <= sketch.most_differing_bits(percent / 100))
        & (first_band == F.col("x.band")),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    more = materialise(_confirmed(open_pairs, sets, percent))
    if not more.isEmpty():
        found = connected_components(links.union(more))

    by_class = classes.select("same", "node").join(found, "node", "left").select(
        F.col("same"), F.coalesce("component", "node").alias("component")
    )
    return (
        signed.groupBy("doc_id")
        .agg(F.min(F.struct("same", "n_shingles")).alias("own"))
        .select("doc_id", "own.n_shingles", "own.same")
        .join(by_class, "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
