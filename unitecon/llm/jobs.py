"""Entry points ``(spark, export_folder) -> DataFrame`` of the corpus operators."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.functions.shipping import ship_by_value
from unitecon.llm import fingerprints, html_text, id_files, language_model, line_dedup, mixing, near_dedup, quality, rules, toxicity
from unitecon.llm.bpe import shared_codec
from unitecon.llm.text import as_bytes, map_columns
from unitecon.sources.workspace import run_folder

ship_by_value(__name__)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Shares of all words that a training corpus should have of each domain.
DOMAIN_TARGETS = {"clean": 0.97, "low_quality": 0.01, "toxic": 0.02}


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, domain`` of the labelled documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null and toxic is not null")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").otherwise("clean")
    return labels.select("doc_id", domain.alias("domain"))


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for the domains to reach their shares."""
    rates = mixing.mixing_rates(_documents(spark, folder), labelled_domains(spark, folder), DOMAIN_TARGETS)
    shares = [F.get("posterior", F.lit(i)).alias(f"p_{name}") for i, name in enumerate(DOMAIN_TARGETS)]
    return rates.select("doc_id", "n_words", *shares, "rate")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of its edited version, and how alike they are."""
    docs = _documents(spark, folder).withColumn("text", F.coalesce("text", F.lit("")))
    rows = fingerprints.with_next_document(fingerprints.with_fingerprint(docs, "text", "own"))
    rows = rows.withColumn("edited", fingerprints.edited_text()).withColumn("next", F.col("next.own"))
    rows = fingerprints.with_fingerprint(rows, "edited", "changed")
    return rows.select(
        "doc_id",
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("own").alias("fingerprint"),
        fingerprints.as_text("changed").alias("edited_fingerprint"),
        fingerprints.likeness("own", "changed").alias("near_edited"),
        fingerprints.likeness("own", "next").alias("near_next"),
    )


def write_and_read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token-id files of all texts, read back: each document's place and checksum."""
    path = run_folder(spark, "id_files")
    id_files.write_id_files(_documents(spark, folder), _tokenizer(), path)
    return id_files.read_id_files(spark, path, lambda ids: zlib.crc32(ids.tobytes()), "ids_crc32 bigint")


def score_with_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text, learnt from four fifths of them."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(docs, docs.where(~held_out), held_out)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    texts = html_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text, and whether it passes the quality rules."""
    docs = _documents(spark, folder)
    base_failed = rules.first_broken(rules.BASE_RULES).isNotNull()
    cascade = rules.ordered(docs, rules.BASE_RULES + rules.TEXT_RULES)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (
        rules.with_measures(docs)
        .withColumn("broken_rule", rules.first_broken(cascade))
        .select("doc_id", *measures, base_failed.alias("base_failed"), F.col("broken_rule").isNull().alias("kept"), "broken_rule")
    )


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text and the text they decode to, as digests."""
    own_codec = shared_codec(spark, _tokenizer())

    def digest(batch: pa.RecordBatch) -> dict[str, object]:
        codec = own_codec()
        ids = codec.encode_batch([text or "" for text in batch.column("text").to_pylist()])
        return {
            "doc_id": batch.column("doc_id"),
            "n_tokens": np.array([len(x) // 4 for x in ids]),
            "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids],
        }

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_columns(_documents(spark, folder), digest, schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough."""
    docs = _documents(spark, folder)
    weights = quality.train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = quality.score_quality(docs, weights)
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scores.select("doc_id", quality.held_out().alias("held_out"), "score", predicted.alias("predicted"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without the lines found in ten or more documents, as digests."""
    docs = _documents(spark, folder)
    bitmaps = line_dedup.line_keep_bitmaps(docs, min_documents=10, keep_first=False)

    def digest(batch: pa.RecordBatch) -> dict[str, object]:
        pairs = zip(as_bytes(batch.column("text")), batch.column("keep_lines").to_pylist())
        sizes, dropped, texts = zip(*(line_dedup.kept_lines(*pair) for pair in pairs))
        return {
            "doc_id": batch.column("doc_id"),
            "n_lines": np.array(sizes),
            "n_dropped": np.array(dropped),
            "kept_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
        }

    return map_columns(
        line_dedup.with_keep_bitmaps(docs, bitmaps), digest, "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_documents(spark, folder), shingle_words=3, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.held_out())
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs.where(~toxicity.held_out()), labels))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", predicted.alias("predicted"), "toxic")
