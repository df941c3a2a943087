"""Dataset manifests against a plain recursive tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from unitecon.llm import merkle


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and per leaf the siblings on the way to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            first = place // 16 * 16
            proofs[leaf] += [x for i, x in enumerate(nodes[first : first + 16], first) if i != place]
        nodes = [digest(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({source for source, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    found = {}
    for source in sources:
        ids = sorted(i for s, i in rows if s == source)
        leaves = [digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source)) for i in ids]
        found[source] = (ids, leaves, *tree(leaves))
    root, last = tree([found[source][2] for source in sources])
    return {
        i: (leaf, subroot, root, "".join(proof + last[k]))
        for k, source in enumerate(sources)
        for ids, leaves, subroot, proofs in [found[source]]
        for i, leaf, proof in zip(ids, leaves, proofs)
    }


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, "source string, doc_id bigint").repartition(5)
    return merkle.dataset_manifest(docs.withColumn("digest", merkle.row_digest("doc_id", "source")))


#: Leaves per source, made up so that trees end in every kind of short run.
SIZES = {None: 1, "": 2, "b": 16, "é": 17, "a": 256, "B": 257, "long": 4096 + 300, "one more": 256 * 18 + 1}


@pytest.mark.parametrize("more", [0, 20])
def test_manifest_equals_a_plain_tree(spark, more):
    sizes = SIZES | {f"s{i}": 1 for i in range(more)}
    names = [name for name, size in sizes.items() for _ in range(size)]
    rows = [(name, (i * 7919) % 100_003) for i, name in enumerate(names)]
    found = manifest(spark, rows).select(
        "doc_id", "digest", "subroot", "root", merkle.siblings(F.col("proof")).alias("others"), merkle.folded(F.col("digest"), F.col("proof")).alias("again")
    )
    got = {r.doc_id: r for r in found.collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for i, values in want.items():
        assert tuple(got[i])[1:5] == values
        assert got[i].again == got[i].root


def test_a_changed_row_does_not_lead_to_the_root(spark):
    found = manifest(spark, [("a", i) for i in range(40)])
    changed = merkle.folded(F.sha2(F.lit("other"), 256), F.col("proof"))
    assert found.where(changed == F.col("root")).count() == 0


def test_odd_and_missing_rows(spark, odd_docs, no_docs):
    for docs, count in ((odd_docs, 13), (no_docs, 0)):
        leaves = docs.select(F.lit(None).cast("string").alias("source"), "*", merkle.row_digest("doc_id", "text").alias("digest"))
        found = merkle.dataset_manifest(leaves)
        assert {"text", "keep_lines", "subroot", "proof"} <= set(found.columns)
        assert found.where(merkle.folded(F.col("digest"), F.col("proof")) == F.col("root")).count() == count
