"""Removed passages against a plain search for every window of 100 bytes."""

import hashlib
import os
import random

import numpy as np
import pytest

from regframe.llm import repeated_passages
from regframe.llm.repeated_passages import longest_previous_factors, remove_repeats


def plain(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for s in range(len(data) - 99):
            window = data[s : s + 100]
            if window in seen:
                gone[s : s + 100] = True
            seen.add(window)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        out[doc] = (len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents():
    draw = random.Random(3)

    def prose(n):
        return "".join(draw.choices("abcdeé \n", k=n))

    passages = [prose(n) for n in (99, 100, 101, 130, 400)]
    rows = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 5000, "ab" * 700, "\0" * 150, passages[4], passages[4], passages[4][1:]]
    for _ in range(120):
        rows.append("".join(draw.choice([prose(draw.randrange(150)), draw.choice(passages)]) for _ in range(draw.randrange(6))))
    ids = draw.sample(range(-50, 1000), len(rows))
    return list(zip(ids, rows, strict=True))


@pytest.mark.parametrize("many", [20_000, 3])
def test_matches_a_plain_search(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id bigint, text string, at string, spans string")
    got = remove_repeats(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain(rows)
    assert remove_repeats(docs.limit(0)).collect() == []


def test_rows_that_share_an_id_or_have_none(spark):
    """Made-up rows: the first of two equal ones keeps its text, and rows without an id come last."""
    draw = random.Random(8)
    text, other = "".join(draw.choices("abcde ", k=419)), "".join(draw.choices("abcde ", k=301))
    rows = [(5, text), (5, text), (None, other), (6, other), (None, "short")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [(0, 5, 0), (0, 301, 301), (5, 419, 0), (5, 419, 419), (6, 301, 0)]


def test_matches_a_plain_search_over_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).drop("kept").collect()}
    assert got == plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_longest_previous_factors():
    text = "abaababaabaababa$"
    order = sorted(range(len(text)), key=lambda i: text[i:])

    def shared(a, b):
        return next((k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or a + k >= len(text)), len(text))

    common = [0, *(shared(a, b) for a, b in zip(order, order[1:]))]
    expected = [max([shared(i, j) for j in range(i)], default=0) for i in range(len(text))]
    assert longest_previous_factors(order, common).tolist() == expected
