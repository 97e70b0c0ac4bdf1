"""Runs against a plain search over all periods and starts."""

import hashlib
import random

import numpy as np
import pytest

from regframe.llm import periodic_runs
from regframe.llm.suffix_tree import CommonPrefixes, SuffixTree


def plain_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            start, length = i, j + q - i
            if length >= max(6, 4 * q) and not any(q % p == 0 and s <= start and start + length <= s + m for (s, p), m in found.items()):
                found[start, q] = length
            i = j + 1
    return sorted((s, m, q) for (s, q), m in found.items())


def plain_collapsed(words, runs):
    gone = {k for s, m, q in runs for k in range(s + q, s + m)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up(chance):
    """Words with repetitions inside repetitions."""
    words = [chance.choice("abc") for _ in range(chance.randint(0, 8))]
    for _ in range(chance.randint(0, 4)):
        part = [chance.choice("abcd") for _ in range(chance.randint(1, 6))]
        words += part * chance.randint(1, 7) + part[: chance.randint(0, len(part))]
        words += words[-chance.randint(1, 30) :] * chance.choice([0, 0, 1, 4])
    return words[:400]


def test_runs_equal_a_plain_search():
    chance = random.Random(2)
    texts = [made_up(chance) for _ in range(1500)]
    for at in range(0, len(texts), 50):
        some = texts[at : at + 50]
        got = periodic_runs.document_runs([" ".join(t).encode() for t in some])
        for words, (runs, collapsed) in zip(some, got, strict=True):
            expected = plain_runs(words)
            assert [tuple(r) for r in runs.tolist()] == expected, words
            assert collapsed.decode() == plain_collapsed(words, expected)


def test_common_prefixes():
    chance = random.Random(3)
    for size in (1, 2, 50, 200):
        numbers = [chance.randint(1, 2) for _ in range(size)] + [0]
        suffixes, common = SuffixTree(numbers).walk(np.arange(3))
        assert suffixes.tolist() == sorted(range(size + 1), key=lambda i: numbers[i:])
        prefixes = CommonPrefixes(suffixes, common)
        for i in range(size):
            for j in range(i + 1, size + 1):
                same = next(k for k in range(size + 2) if numbers[i : i + k + 1] != numbers[j : j + k + 1])
                assert prefixes.of(np.array([i]), np.array([j])).tolist() == [same]


#: Made-up texts with odd white space, and one that is long.
TEXTS = [
    None,
    "",
    " \t\n",
    "no repetition in this text",
    "ha ha\tha\nha\x0bha  ha",
    "ha ha ha ha ha",
    "x\xa0y x\xa0y x\xa0y x\xa0y x\xa0y x\xa0y é é é é é é",
    "ha ha\tha\nha\x0bha  ha",
    "one two three four five " * 8000 + "end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, runs string")


def test_summaries_in_spark(docs):
    found = periodic_runs.summarized_runs(periodic_runs.find_periodic_runs(docs)).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        words = [w.decode() for w in (TEXTS[row.doc_id or 0] or "").encode().split()]
        runs = [(0, 40_000, 5)] if row.doc_id == len(TEXTS) - 1 else plain_runs(words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{m},{q}\n" for s, m, q in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(plain_collapsed(words, runs).encode()).hexdigest()


def test_empty_table(docs):
    assert periodic_runs.find_periodic_runs(docs.limit(0)).collect() == []
