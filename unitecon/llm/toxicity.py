"""Scoring documents for toxicity with a convolutional text classifier.

Each word is the sum of three rows of a hashed embedding table: one for the
word and two for its first bytes, so that unseen forms of a known stem are
recognised. Filters one, two and three words wide slide over the whole text,
each keeps its highest response, and a logistic layer weighs these. So a few
words give a long text away wherever they stand.

Every labelled document has a part in the model. Four fifths train the network:
a bounded draw of them gives it a start, from which every partition of all of
them trains a network of its own, and Spark averages these, each weight over the
partitions that changed it. The last fifth sets, for each language, the score
from which its documents count as toxic.

The language only chooses the threshold. A score depends on the text alone.

Defined cases: a NULL, empty or blank text has no response and gets the score
of the logistic layer's constant; without any labelled row every score is 0.5;
NULL labels are not used; languages with too few labelled rows take the
threshold of all; repeated rows are scored alike.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.text import FOLD, PUNCTUATION, as_bytes, map_columns, mix, word_hashes
from unitecon.operators.relational import probably_in

ship_by_value(__name__)

#: A score from which a document is taken to be toxic in any language.
THRESHOLD = 0.7
WIDTHS = (1, 2, 3)

#: Bytes of the word beginnings that have embeddings of their own.
STEMS = (4, 6)


@dataclass(frozen=True)
class Training:
    """Size of the network and course of a fit. About ``rows`` labelled texts
    start it in one task, then all train it for ``passes`` rounds; every
    ``check``-th text sets thresholds instead."""

    rows: int = 8_000
    passes: int = 2
    check: int = 5
    rounds: int = 6
    rate: float = 0.05
    buckets: int = 1 << 16
    depth: int = 12
    filters: int = 8
    least_per_language: int = 20
    seed: int = 7


@dataclass
class Network:
    """Weights of the classifier and the thresholds found for it."""

    words: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: THRESHOLD})

    def weights(self) -> list[np.ndarray]:
        return [self.words, self.filters, self.offsets, self.output]

    @classmethod
    def fresh(cls, how: Training) -> Network:
        draw = np.random.default_rng(how.seed)
        count = how.filters * len(WIDTHS)
        filters = draw.normal(0, 0.3, (max(WIDTHS), how.depth, count)).astype(np.float32)
        return cls(
            words=draw.normal(0, 0.05, (how.buckets, how.depth)).astype(np.float32),
            filters=filters * reach(count),
            offsets=np.zeros(count, np.float32),
            output=np.append(draw.normal(0.5, 0.1, count), 0).astype(np.float32),
        )

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter and where it starts, read in pieces."""
        best = np.full(self.filters.shape[2], -np.inf, np.float32)
        at = np.zeros(len(best), np.int64)
        for start in range(0, len(rows), _PIECE):
            piece = self.words[rows[start : start + _PIECE + len(self.filters) - 1]].sum(axis=1)
            count = min(_PIECE, len(rows) - start)
            found = piece[:count] @ self.filters[0]
            for shift in range(1, len(self.filters)):
                ahead = piece[shift : shift + count]
                found[: len(ahead)] += ahead @ self.filters[shift]
            where = found.argmax(axis=0)
            highest = found[where, np.arange(len(best))]
            better = highest > best
            best[better], at[better] = highest[better], where[better] + start
        return best + self.offsets, at

    def score(self, rows: np.ndarray) -> float:
        pooled = np.maximum(self.respond(rows)[0], 0) if len(rows) else np.zeros(len(self.offsets))
        return _probability(float(pooled @ self.output[:-1] + self.output[-1]))


#: Words whose responses are computed at once.
_PIECE = 4096


def reach(count: int) -> np.ndarray:
    """1 where a filter covers a shift, else 0."""
    widths = np.repeat(WIDTHS, count // len(WIDTHS))
    return (np.arange(max(WIDTHS))[:, None, None] < widths).astype(np.float32)


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def word_rows(text: bytes | None, buckets: int) -> np.ndarray:
    """The embedding rows of each word: of itself and of its beginnings."""
    words = word_hashes(text, PUNCTUATION)
    if not len(words):
        return np.zeros((0, 1 + len(STEMS)), np.int32)
    kind = np.frombuffer(text.translate(PUNCTUATION), np.uint8)
    edges = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(kind)]))
    real = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][real], edges[1:][real]
    letters = np.frombuffer(text.translate(FOLD), np.uint8)
    hashes, stem = [words], np.zeros(len(words), np.uint64)
    for i in range(max(STEMS)):
        at = starts + i
        letter = np.where(at < ends, letters[np.minimum(at, len(letters) - 1)], 0)
        stem = (stem << np.uint64(8)) | letter.astype(np.uint64)
        if i + 1 in STEMS:
            hashes.append(mix(stem + np.uint64(i + 1)))
    return (np.stack(hashes, axis=1) % np.uint64(buckets)).astype(np.int32)


def _step(weights: np.ndarray, squares: np.ndarray, at: object, slope: np.ndarray, rate: float) -> None:
    """An update whose size shrinks with the slopes each weight has seen."""
    squares[at] += slope * slope
    weights[at] -= rate * slope / np.sqrt(squares[at])


def train_network(
    net: Network, seen: list[np.ndarray], texts: list[np.ndarray], labels: np.ndarray, how: Training, rounds: int
) -> None:
    """Fits ``net`` to texts, given as embedding rows, one after another.

    ``seen`` holds the squared slopes that each weight has met so far. Every
    other round leaves out the texts that were clearly right before.
    """
    covers = reach(len(net.offsets))
    draw = np.random.default_rng(how.seed)
    clear = np.array([not len(rows) for rows in texts], bool)
    for turn in range(rounds):
        for i in draw.permutation(len(texts)):
            rows = texts[i]
            if not len(rows) or (turn % 2 and clear[i]):
                continue
            responses, at = net.respond(rows)
            pooled = np.append(np.maximum(responses, 0), 1).astype(np.float32)
            error = _probability(float(pooled @ net.output)) - labels[i]
            clear[i] = abs(error) < 0.05
            if abs(error) < 0.01:
                continue
            slopes = error * net.output[:-1] * (responses > 0)
            places = at + np.arange(len(net.filters))[:, None]
            inside = places < len(rows)
            hit = rows[np.minimum(places, len(rows) - 1)]
            vectors = net.words[hit].sum(axis=2) * inside[:, :, None]
            moved, which = np.unique(hit, return_inverse=True)
            pull = np.zeros((len(moved), net.words.shape[1]), np.float32)
            shares = (net.filters * slopes).transpose(0, 2, 1) * inside[:, :, None]
            np.add.at(pull, which.reshape(hit.shape), shares[:, :, None])
            _step(net.filters, seen[1], slice(None), vectors.transpose(0, 2, 1) * slopes * covers, how.rate)
            _step(net.words, seen[0], moved, pull, how.rate)
            _step(net.offsets, seen[2], slice(None), slopes, how.rate)
            _step(net.output, seen[3], slice(None), error * pooled, how.rate)


def best_threshold(scores: np.ndarray, toxic: np.ndarray, rows: np.ndarray | int = 1) -> float:
    """The score that parts toxic texts from others with the fewest errors, in
    the middle of the gap; ``THRESHOLD`` where only one label occurs.

    Each score stands for ``rows`` texts, of which ``toxic`` are toxic.
    """
    clean = rows - toxic
    if not clean.any() or not toxic.any():
        return THRESHOLD
    order = np.argsort(scores, kind="stable")
    scores, toxic, clean = scores[order], toxic[order], clean[order]
    wrong = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    edges = np.concatenate(([0], scores, [1]))
    wrong = np.where(edges[1:] > edges[:-1], wrong, toxic.sum() + clean.sum() + 1)
    best = np.flatnonzero(wrong == wrong.min())
    cut = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[cut] + edges[cut + 1]) / 2)


def find_thresholds(scored: DataFrame, how: Training) -> dict[str | None, float]:
    """The threshold of each language that has enough rows, and of all (None),
    from every row of ``scored(lang, score, label)``, to four decimals."""
    counts = [F.sum("toxic").alias("toxic"), F.sum("rows").alias("rows")]
    ones = scored.select("lang", F.round("score", 4).alias("score"), F.col("label").alias("toxic"), F.lit(1).alias("rows"))
    tally = ones.groupBy("lang", "score").agg(*counts)
    every = tally.groupBy("score").agg(*counts).select(F.lit(None).cast("string").alias("lang"), "score", "toxic", "rows")

    def limit(group: pd.DataFrame) -> pd.DataFrame:
        lang, toxic, rows = group["lang"].iloc[0], group["toxic"].to_numpy(), group["rows"].to_numpy()
        enough = lang is None or (rows.sum() >= how.least_per_language and 0 < toxic.sum() < rows.sum())
        return pd.DataFrame({"lang": [lang], "threshold": [best_threshold(group["score"].to_numpy(), toxic, rows)], "enough": [enough]})

    groups = tally.where("lang is not null").unionByName(every).groupBy("lang")
    limits = groups.applyInPandas(limit, "lang string, threshold double, enough boolean").where("enough")
    return {None: THRESHOLD} | {row.lang: row.threshold for row in limits.collect()}


def _lines(weights: list[np.ndarray], depth: int) -> np.ndarray:
    """All weights as lines of ``depth`` numbers, the last one filled up with zeros."""
    flat = np.concatenate([x.ravel() for x in weights])
    return np.append(flat, np.zeros(-len(flat) % depth, np.float32)).reshape(-1, depth)


def _start(docs: DataFrame, known: DataFrame, how: Training) -> tuple[Network, list[np.ndarray]] | None:
    """A network fitted to about ``how.rows`` texts, and the slopes it has seen.

    A fixed draw by id takes them, so a repeated run starts the same.
    """
    share = how.rows / max(known.count(), 1)
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    # The ids are bounded by ``rows``, so every task can hold them.
    texts = docs.join(F.broadcast(known.where(draw < int(share * 1_000_000))), F.col("doc_id") == F.col("id"))

    def hashed(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [word_rows(text, how.buckets) for text in as_bytes(batch.column("text"))]
        return {name: batch.column(name) for name in ("doc_id", "label")} | {"rows": pa.array([x.ravel() for x in rows], pa.list_(pa.int32()))}

    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.drop_duplicates("doc_id").sort_values("doc_id")
        net = Network.fresh(how)
        seen = [np.full_like(x, 0.1) for x in net.weights()]
        texts = [rows.reshape(-1, 1 + len(STEMS)) for rows in sample["rows"]]
        train_network(net, seen, texts, sample["label"].to_numpy(), how, how.rounds)
        return pd.DataFrame({"network": [pickle.dumps((vars(net), seen))]})

    sample = map_columns(texts, hashed, "doc_id bigint, label int, rows array<int>")
    fitted = sample.groupBy().applyInPandas(learn, "network binary").first()
    if not fitted:
        return None
    weights, seen = pickle.loads(fitted[0])
    return Network(**weights), seen


def _train_on_all(docs: DataFrame, known: DataFrame, net: Network, seen: list[np.ndarray], how: Training) -> Network:
    """``net`` after training on every labelled text, averaged over partitions."""
    start = docs.sparkSession.sparkContext.broadcast((vars(net), seen))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, slopes = pickle.loads(pickle.dumps(start.value))
        own, count = Network(**own), 0
        before = _lines(own.weights(), how.depth)
        for batch in batches:
            texts = [word_rows(text, how.buckets) for text in as_bytes(batch.column("text"))]
            train_network(own, slopes, texts, batch.column("label").to_numpy(), how, how.passes)
            count += len(texts)
        after = _lines(own.weights(), how.depth)
        moved = np.flatnonzero((after != before).any(axis=1))
        columns = [pa.array(moved), pa.array(np.full(len(moved), count)), *(pa.array(x.astype(float)) for x in after[moved].T)]
        yield pa.RecordBatch.from_arrays(columns, ["line", "texts", *names])

    names = [f"w{i}" for i in range(how.depth)]
    # Where the labels are too many to send to every task, texts are shuffled to
    # meet them; those without a label stay behind.
    labelled = probably_in(docs, "doc_id", known, "id")
    texts = labelled.join(known, F.col("doc_id") == F.col("id")).select("text", "label")
    trained = texts.mapInArrow(train, "line bigint, texts bigint, " + ", ".join(f"{name} double" for name in names))
    means = [(F.sum(F.col(name) * F.col("texts")) / F.sum("texts")).alias(name) for name in names]
    found = trained.groupBy("line").agg(*means).toArrow()
    lines = _lines(net.weights(), how.depth)
    lines[found["line"].to_numpy()] = np.stack([found[name].to_numpy() for name in names], axis=1)
    ends = np.cumsum([x.size for x in net.weights()])
    parts = np.split(lines.ravel()[: ends[-1]], ends[:-1])
    return Network(*(part.reshape(x.shape) for part, x in zip(parts, net.weights())))


def train_toxicity(docs: DataFrame, labelled: DataFrame, how: Training = Training()) -> Network | None:
    """A network learnt from all of ``labelled(doc_id, toxic)``; None without rows."""
    known = labelled.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    known = known.withColumnRenamed("doc_id", "id")

    def checks(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("bigint"), F.lit(how.seed)), F.lit(how.check)) == 0

    texts = docs.select("doc_id", "lang", "text")
    train_docs, train_known = texts.where(~checks("doc_id")), known.where(~checks("id"))
    started = _start(train_docs, train_known, how)
    if started is None:
        return None
    net = _train_on_all(train_docs, train_known, *started, how)
    scored = _scored(texts.where(checks("doc_id")), net).join(known, F.col("doc_id") == F.col("id"))
    net.thresholds = find_thresholds(scored, how)
    return net


def score_toxicity(docs: DataFrame, net: Network | None) -> DataFrame:
    """``doc_id, score, toxic``: 1 is most toxic; ``toxic`` follows the
    threshold of the document's language."""
    return _scored(docs, net).select("doc_id", "score", "toxic")


def _scored(docs: DataFrame, net: Network | None) -> DataFrame:
    model = docs.sparkSession.sparkContext.broadcast(net and vars(net))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value and Network(**model.value)
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            scores = [known.score(word_rows(text, len(known.words))) if known else 0.5 for text in texts]
            limits = known.thresholds if known else {None: THRESHOLD}
            toxic = [score >= limits.get(lang, limits[None]) for score, lang in zip(scores, batch.column("lang").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(scores, pa.float64()), pa.array(toxic, pa.bool_())],
                ["doc_id", "lang", "score", "toxic"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "text")
    return rows.mapInArrow(run, "doc_id bigint, lang string, score double, toxic boolean")


def held_out() -> Column:
    """A third of all ids, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
