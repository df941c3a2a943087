"""Winnowing fingerprints of documents, with Spark functions only.

Every run of five words is hashed; of every 16 runs in a row the one with the
smallest hash is kept, the rightmost of equals, with its position. So any
passage of 20 or more words that two texts share gives both at least one equal
hash. Order follows the upper 31 bits of a hash, packed with the position
into one number; fingerprints hold all 64 bits.

Defined cases: a NULL text is an empty one and has no hashes; a text of
fewer than five words is hashed as a whole; two texts without hashes are
alike (1), one with and one without are not (0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a hashed run.
RUN = 5

#: Runs of which one is kept; a power of two.
WINDOW = 16

#: Documents that are neighbours by id are handled in groups of about this size.
GROUP = 1024

#: Groups whose boundaries are small enough to send to every task (32 MB).
MOST_GROUPS = 2_000_000

_BLANKS = r"[\x20\x09-\x0D]+"
_LOW = 0xFFFFFFFF


def _least_with_later(step: int) -> Column:
    return F.transform("_least", lambda x, i: F.least(x, F.get("_least", i + step)))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: ``positions`` and ``hashes`` of the kept runs of ``text``.

    The steps are columns of their own, so that each is evaluated once.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _BLANKS), lambda word: word != "")
    rows = rows.withColumn("_words", F.transform(words, lambda word: F.xxhash64(word)))
    run = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(RUN)])
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - RUN, F.lit(0)))
    rows = rows.withColumn("_runs", F.when(F.size("_words") > 0, F.transform(starts, run)).otherwise(F.array().cast("array<bigint>")))
    packed = F.transform("_runs", lambda x, i: F.shiftleft(F.shiftrightunsigned(x, 33), 32) + (F.lit(_LOW) - i))
    rows = rows.withColumn("_least", packed)
    step = 1
    while step < WINDOW:  # least of 2, 4, 8, 16 runs from each start
        rows = rows.withColumn("_least", _least_with_later(step))
        step *= 2
    full = F.slice("_least", 1, F.greatest(F.size("_least") - WINDOW + 1, F.lit(1)))
    kept = F.transform(F.array_distinct(full), lambda x: (F.lit(_LOW) - x.bitwiseAND(F.lit(_LOW))).cast("int"))
    rows = rows.withColumn("_kept", kept)
    hashes = F.transform("_kept", lambda i: F.get("_runs", i))
    chosen = F.struct(F.col("_kept").alias("positions"), hashes.alias("hashes"))
    return rows.withColumn(name, chosen).drop("_words", "_runs", "_least", "_kept")


def as_text(fingerprint: str) -> Column:
    """``position:hash`` of each kept run, in order."""
    pair = lambda position, value: F.concat(position, F.lit(":"), F.hex(value))
    return F.array_join(F.zip_with(f"{fingerprint}.positions", f"{fingerprint}.hashes", pair), " ")


def likeness(one: str, other: str) -> Column:
    """Shared share of the distinct hashes of two fingerprints."""
    a, b = F.col(f"{one}.hashes"), F.col(f"{other}.hashes")
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def with_next_document(docs: DataFrame) -> DataFrame:
    """Add ``next``, all columns of the document with the next lower ``doc_id``;
    after the lowest comes the highest.

    Documents are grouped by id range. Each group also gets the first document
    of the group below, so neighbours always meet and no task holds them all.
    """
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    width = max(1.0, (float(high or 0) - float(low or 0) + 1) * GROUP / max(count, 1))
    grouped = docs.withColumn("_group", F.floor((F.col("doc_id").cast("double") - F.lit(float(low or 0))) / width))
    ends = grouped.groupBy("_group").agg(F.max("doc_id").alias("top"))
    above = F.lead("_group").over(Window.orderBy("_group"))
    first = F.min("_group").over(Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("top", F.coalesce(above, first).alias("_to"))
    if count < MOST_GROUPS * GROUP:
        ends = F.broadcast(ends)  # two numbers a group
    guests = docs.join(ends, F.col("doc_id") == F.col("top")).select(*docs.columns, F.col("_to").alias("_group"))
    both = grouped.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    order = Window.partitionBy("_group").orderBy("_guest", F.desc("doc_id"))
    return both.withColumn("next", F.lead(F.struct(*docs.columns)).over(order)).where(~F.col("_guest")).drop("_group", "_guest")


def edited_text() -> Column:
    """The text with its last half replaced by the start of the next document."""
    half = F.floor(F.char_length("text") / 2).cast("int")
    return F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
