"""Language, quality and domain models: held-out accuracy, and odd rows."""

import os
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from regframe.llm import domain_scores, language, quality
from regframe.llm.blocks import text_blocks
from regframe.llm.tables import held_out

#: Made-up odd texts for documents without labels or languages.
ODD = [(10_001, None), (10_002, ""), (10_003, "123 --- 456"), (10_004, "a"), (10_005, "длинный " * 20_000), (10_006, "same"), (10_007, "same")]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).withColumn("score", F.lit("clash"))
    return docs, spark.read.parquet(f"{folder}/labels.parquet")


def test_languages_of_held_out_documents(tables):
    docs, _ = tables
    found = language.identify_languages(docs, language.fit_languages(docs))
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").withColumn("held", held_out()).collect()
    assert len(rows) == docs.count()
    known = [r.lang == r.lang_pred for r in rows if r.held and r.lang]
    assert np.mean(known) > 0.98
    by_id = {r.doc_id: r for r in rows}
    for i in (10_001, 10_002, 10_003):
        assert (by_id[i].lang_pred, by_id[i].score, by_id[i].rejected) == ("und", 0.0, True)
    assert by_id[10_005].rejected and by_id[10_005].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in rows)
    kept = language.drop_unidentified(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in rows} - {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in rows if r.rejected}


#: The same sentences in languages that no document of the tables has, and words of random letters.
UNKNOWN = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
    " ".join("".join(w) for w in np.random.default_rng(3).choice(list("abcdefghijklmnopqrstuvwxyz"), size=(500, 6))),
]


def test_texts_in_no_learned_language_are_rejected_and_short_ones_kept(spark, tables):
    docs, _ = tables
    own = docs.filter(held_out() & F.col("lang").isNotNull())
    short = own.selectExpr("doc_id + 20000 AS doc_id", "substring_index(text, '.', 1) AS text").filter("length(text) BETWEEN 15 AND 60")
    odd = spark.createDataFrame(list(enumerate(UNKNOWN, 30_000)), "doc_id bigint, text string")
    found = language.identify_languages(own.select("doc_id", "text").unionByName(short).unionByName(odd), language.fit_languages(docs)).collect()
    assert all(r.rejected for r in found if r.doc_id >= 30_000)
    for low, high in ((0, 20_000), (20_000, 30_000)):
        kept = [not r.rejected for r in found if low <= r.doc_id < high]
        assert len(kept) > 100 and np.mean(kept) > 0.99


def test_quality_of_held_out_documents(tables):
    docs, labels = tables
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels))
    rows = scores.join(labels, "doc_id", "left").withColumn("held", held_out()).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.5) == (r.quality == 1) for r in rows if r.held and r.quality is not None]
    assert np.mean(right) > 0.95


def test_models_of_empty_tables(tables):
    docs, labels = (t.limit(0) for t in tables)
    assert language.fit_languages(docs) is None and quality.fit_quality(docs, labels) is None
    some = tables[0].limit(3)
    assert {r.lang_pred for r in language.identify_languages(some, None).collect()} == {"und"}
    assert {r.score for r in quality.score_quality(some, None).collect()} == {0.5}
    assert {r.score for r in domain_scores.score_domain(some, labels.select("doc_id")).collect()} != {None}
    assert domain_scores.score_domain(docs, labels).collect() == []


def test_domain_scores_match_plain_counts(spark):
    rows = [(1, "Abba abba 12, abba"), (2, "zzz"), (3, None), (4, " .. "), (5, "кот и пёс\nab"), (6, "кот и abba"), (7, "пёс и кот"), (8, "ab 12 ab 12")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    own = {1, 5, 8}
    target = spark.createDataFrame([(i,) for i in (*own, 5, 99)], "doc_id bigint")
    texts = {i: re.findall(r"[^\W_]+", (text or "").lower()) for i, text in rows}
    vocabulary = {w for text in texts.values() for w in text}
    in_target, in_all = (sum(len(texts[i]) for i in ids) for ids in (own, texts))

    def loss(text, ids, scale):
        single = Counter(w for i in ids for w in texts[i])
        double = Counter(p for i in ids for p in pairwise(texts[i]))
        total, out = sum(single.values()), []
        for before, word in zip([None, *text], text):
            chance = (single[word] * scale + 1) / (total * scale + len(vocabulary))
            if before:
                chance = (double[before, word] * scale + 10 * chance) / (single[before] * scale + 10)
            out.append(-np.log(chance))
        return np.mean(out)

    found = domain_scores.score_domain(docs, target, weight=10).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 9))
    for r in found:
        text = texts[r.doc_id]
        assert r.n_tokens == len(text)
        if not text:
            assert (r.target_loss, r.background_loss, r.score) == (None, None, 0.0)
            continue
        both = [loss(text, own - {r.doc_id}, 1), loss(text, texts, in_target / in_all)]
        assert np.allclose([r.target_loss, r.background_loss, r.score], [*both, both[0] - both[1]])


def test_blocks_hold_every_text_once():
    import pyarrow as pa

    texts = ["", None, "é" * 10, "x" * 100, "", "yy", ""]
    column = pa.array(["cut", *texts]).slice(1)
    for limit in (1, 7, 10_000):
        got = [bytes(b.data[x:y]).decode() for b in text_blocks(column, limit, rows=3) for x, y in zip(b.offsets, b.offsets[1:])]
        assert got == [t or "" for t in texts]


def test_units_of_words_lie_in_files_of_a_few(spark):
    docs = spark.range(60).coalesce(1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' and '), 50000) AS text", "false AS own")
    units = domain_scores.read_units(docs)
    in_files = [r["count"] for r in units.groupBy("_metadata.file_path").count().collect()]
    assert sum(in_files) > domain_scores.UNITS_IN_FILE >= max(in_files)
    assert units.selectExpr("sum(size(words))").first()[0] == 60 * 100_000
