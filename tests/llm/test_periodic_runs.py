"""Periodic runs against a comparison of all words at every lag."""

from __future__ import annotations

import random

import numpy as np

from unitecon.llm import periodic_runs


def every_run(words):
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end + lag - start >= max(6, 4 * lag) and end > start:
                found.setdefault((start, end + lag), lag)
            start = end + 1
    return sorted(((start, end - start, lag) for (start, end), lag in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(3)
    for _ in range(1500):
        words, kinds = [], draw.choice([1, 2, 3, 6])
        for _ in range(draw.randint(0, 6)):
            part = [draw.randrange(kinds) for _ in range(draw.choice([1, 2, 3, 5, 17, 20, 33, 40]))]
            words += (part * draw.choice([1, 4, 5, 6]))[: draw.choice([5, 100, 300])]
            words += [draw.randrange(100)] * draw.randint(0, 1)
        assert periodic_runs.find_runs(np.array(words, np.int64)) == every_run(words), words


def test_long_periods_in_long_texts():
    text = b" ".join(b"%d" % (i % 30_000) for i in range(150_000))
    assert periodic_runs.collapse(text)[1] == [(0, 150_000, 30_000)]


def test_collapsed_texts_of_odd_rows(spark, odd_docs, no_docs):
    found = [r for r in periodic_runs.collapse_runs(odd_docs).collect()]
    texts = {r.doc_id: r.collapsed for r in found}
    assert len(found) == 13 and texts[3] == texts[4] == texts[5] == ""
    assert texts[8] == "again and again and again" and texts[6] == "word" and texts[9] == "x" * 30_000
    assert periodic_runs.collapse_runs(no_docs).count() == 0
