"""Repeated runs against a search over every period, on made-up words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from keyledger.llm import periodic_runs


def expected_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of every run, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b, q) for (a, b), q in found.items())


def repetitive(seed: int) -> list[int]:
    own, words = random.Random(seed), []
    for _ in range(own.randint(1, 6)):
        passage = [own.randrange(own.choice([1, 2, 3, 9])) for _ in range(own.randint(1, 30))]
        words += (passage * own.randint(1, 9))[:own.randint(1, 200)] + [own.randrange(3) for _ in range(own.randint(0, 3))]
    return words


@pytest.mark.parametrize("part", range(4))
def test_runs_equal_a_search_over_every_period(part):
    for seed in range(part * 200, part * 200 + 200):
        words = repetitive(seed)
        assert periodic_runs.runs_of(np.array(words)).tolist() == [list(r) for r in expected_runs(words)], seed


def test_block_products_are_exact():
    own = np.random.default_rng(3)
    words = own.integers(0, 1 << 20, 4096)
    words[2000:2600] = words[1200:1800]
    at, distance = periodic_runs.recurrences(words, np.arange(0, 4096, 512), 512)
    assert (at.tolist(), distance.tolist()) == ([], [])
    at, distance = periodic_runs.recurrences(words, np.array([1200, 1250, 1301]), 512)
    assert list(zip(at.tolist(), distance.tolist())) == [(1200, 800), (1250, 800)]


def test_texts_keep_one_copy_of_each_run(spark):
    texts = [None, "", " \t\n", "one", "a b " * 5, "x a b  a b a b\na b a b a b y", "na " * 30_000,
             "a a a a a", "Z" * 70_000, "a a a a a a", "a a a a a a"]
    texts += [" ".join(f"w{w}" for w in repetitive(s)) for s in range(40)]
    rows = [(i % 50, t, "clash", 7) for i, t in enumerate(texts)] + [(None, "b b b b b b b", "clash", 7)]
    docs = spark.createDataFrame(rows, "id long, text string, runs string, n_words int").coalesce(1)
    found = periodic_runs.repeated_runs(docs).collect()
    assert len(found) == len(rows)
    for (id, text, *_), row in zip(rows, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = expected_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for a, b, q in runs for i in range(a + q, b)}
        assert (row["id"], row["n_words"]) == (id, len(words))
        assert [tuple(r) for r in row["runs"]] == [(a, b - a, q) for a, b, q in runs]
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_documents(spark):
    assert periodic_runs.repeated_runs(spark.createDataFrame([], "id long, text string")).collect() == []
