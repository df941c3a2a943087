"""Quality rules as a short-circuit cascade, with Spark functions only.

A document is rejected by the first rule it breaks, so cheap rules that reject
much should come first. ``ordered`` measures each rule on a bounded sample,
its share of rejections and its time, and sorts by rejections per second. The
order never changes which documents are kept, only the work and which of
several broken rules is named. Spark evaluates the branches of the cascade one
by one and stops at the first that holds.

Defined cases: a NULL or empty text has no words and breaks ``few_words``;
repeated rows are judged alike; on an empty table rules keep their order.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that prose hardly uses.
SYMBOLS = "#*$%&|<>"

#: Words in a window whose repetition counts.
WINDOW = 8

_BLANKS = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """``breaks`` is an SQL condition on the columns of ``with_measures``."""

    name: str
    breaks: str


def with_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words`` and ``words`` of the whole text.

    Write or cache the result before filtering by a measure: Spark would move
    the filter below the steps and repeat them for every word."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("words", F.filter(F.split(text, _BLANKS), lambda word: word != ""))
    rows = rows.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != ""))
    rows = rows.withColumn("_hashes", F.transform("words", lambda word: F.xxhash64(word)))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_hashes") - WINDOW, F.lit(0)))
    window = lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])
    rows = rows.withColumn("_windows", F.when(F.size("words") >= WINDOW, F.transform(starts, window)))
    # Only texts with a repeated window sort them, to see which ones repeat.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("_placed", F.when(repeats, placed))
    hash_at = lambda i: F.get("_placed", i)["hash"]
    found = F.filter("_placed", lambda x, i: x["hash"].eqNullSafe(hash_at(i - 1)) | x["hash"].eqNullSafe(hash_at(i + 1)))
    rows = rows.withColumn("_at", F.sort_array(F.transform(found, lambda x: x["at"])))
    covered = F.transform("_at", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - at, F.lit(WINDOW))))
    return rows.withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("bigint"),
            "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("bigint"),
        }
    ).drop("_lines", "_hashes", "_windows", "_placed", "_at")


#: Rules every corpus starts with.
BASE_RULES = [
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
]

#: Rules against tables, shouting, babble and markup.
TEXT_RULES = [
    Rule("symbols", "n_symbols > 0.2 * n_words"),
    Rule("word_length", "word_chars not between 2 * n_words and 20 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.5 * n_lines"),
    Rule("shouting", "size(filter(words, word -> endswith(word, '!!'))) > 0.3 * n_words"),
    Rule("few_kinds_of_words", "size(array_distinct(words)) < 0.1 * sqrt(n_words * least(n_words, 400))"),
    Rule("no_letters", r"size(filter(words, word -> not word rlike r'\p{L}')) > 0.4 * n_words"),
]


def ordered(docs: DataFrame, rules: list[Rule], sample: int = 2_000) -> list[Rule]:
    """``rules`` by rejections per second on at most ``sample`` documents."""
    rows = with_measures(docs.select("text").limit(sample)).cache()

    def seconds(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        found = rows.where(condition).count()
        return time.perf_counter() - began, found

    seconds("true")  # fills the cache
    empty = seconds("n_words < 0")[0]
    worth = {}
    for rule in rules:
        took, rejected = seconds(rule.breaks)
        worth[rule.name] = rejected / max(took - empty, 1e-3)
    rows.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_broken(rules: list[Rule]) -> Column:
    """Name of the first rule a document breaks; NULL if it passes all."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.breaks), rule.name).otherwise(verdict)
    return verdict
