"""Benchmark leaks against exact containment of every item in every text."""

import random
import re

from regframe.llm.decontaminate import drop_leaks, find_leaks


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_matches_exact_containment(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(draw.choices(vocabulary, k=n))) for i, n in enumerate([5, 6, 9, 14, 30, 60, 60, 4, 0])]
    items += [(9, None), (None, " ".join(draw.choices(vocabulary, k=20))), items[3], items[3]]
    docs = []
    for d in range(120):
        text = draw.choices(vocabulary, k=draw.choice([0, 3, 50, 2000]))
        _, item = draw.choice(items)
        part = (item or "").upper().split()
        for _ in range(d % 4):  # change some words, so that containments on both sides of the limit occur
            if part:
                part[draw.randrange(len(part))] = "changed"
        at = draw.randrange(len(text) + 1)
        docs.append((d, " ".join(text[:at]) + ",\n" + " - ".join(part) + ". " + " ".join(text[at:])))
    docs += [(120, None), (121, ""), (122, docs[3][1]), (123, docs[3][1])]
    table = spark.createDataFrame([(*d, "clash", "clash") for d in docs], "doc_id bigint, text string, item string, shingle string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = {}
    for d, text in docs:
        for i, item in items:
            own = shingles(item)
            if own and len(own & shingles(text)) >= 0.8 * len(own):
                expected[d, i] = (len(own), len(own & shingles(text)))
    got = find_leaks(table, benchmark).collect()
    assert len(got) == len(expected) > 20
    assert {(r.doc_id, r.item_id): (r.n_shingles, r.n_shared) for r in got} == expected
    kept = drop_leaks(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert find_leaks(table.limit(0), benchmark).collect() == []
    assert find_leaks(table, benchmark.limit(0)).collect() == []


def test_each_row_is_judged_by_itself(spark):
    """Made-up rows that share an id or have none."""
    item = "one two three four five six seven eight nine ten"
    rows = [(1, "one two three four five six seven"), (1, "five six seven eight nine ten"), (2, item), (2, item), (2, "clean"), (None, item), (None, "clean"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert sorted((r.doc_id or 0, r.containment) for r in find_leaks(docs, benchmark).collect()) == [(0, 1.0), (2, 1.0)]
    assert sorted(map(str, drop_leaks(docs, benchmark).collect())) == sorted(map(str, spark.createDataFrame([r for r in rows if r[1] != item], docs.schema).collect()))


def test_texts_are_read_once(spark, tmp_path):
    """The leaks are counted from stored shingles, so no text is read or shuffled again."""
    item = "one two three four five six seven"
    path = str(tmp_path / "docs")
    spark.createDataFrame([(1, f"zero {item} eight"), (2, "clean")], "doc_id bigint, text string").write.parquet(path)
    leaks = find_leaks(spark.read.parquet(path), spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    assert not [file for file in leaks.inputFiles() if path in file]
    assert [(r.doc_id, r.item_id, r.n_shared) for r in leaks.collect()] == [(1, 7, 3)]
