"""Near duplicates against all pairs of full shingle sets, and components against a plain search."""

import random
import re

from regframe.llm import near_duplicates as module
from regframe.llm.components import connected_components
from regframe.llm.near_duplicates import drop_near_duplicates, near_duplicates


def plain_components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def shingles(text, size):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def made_up_documents():
    draw = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)] + ["É", "é", "\xa0x"]
    texts = [None, "", " \n ", "one", "ONE", "one two", "One  two", "two one", "long " * 4000, "a b c", "a b c d"]
    for size in (1, 1, 2, 3, 5, 60):  # groups of copies with more and more changed words
        for _ in range(6 if size < 60 else 1):
            base = draw.choices(vocabulary, k=draw.choice([20, 80, 300]))
            for _ in range(size):
                copy = list(base)
                for _ in range(draw.randrange(1 + len(base) // 25)):
                    copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
                texts += [" ".join(copy)] * draw.choice([1, 1, 2])
    order = list(range(len(texts)))
    draw.shuffle(order)
    return [(order[i], t) for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id bigint, text string, band string, component string")
    for size, percent in ((3, 85), (5, 80)):
        sets = {d: shingles(t, size) for d, t in rows}
        links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        expected = plain_components(sets, links)
        got = near_duplicates(docs, size, percent).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: r.n_shingles for r in got} == {d: len(s) for d, s in sets.items()}
        assert {r.doc_id: r.component_id for r in got} == expected
        assert {r.doc_id for r in got if r.kept} == set(expected.values())
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert near_duplicates(docs.limit(0)).collect() == []


def test_copies_changed_too_much_are_told_apart_without_their_texts(spark, monkeypatch):
    draw = random.Random(4)
    base = [f"w{i}" for i in range(300)]  # made up for the test, as are its changed copies
    rows = []
    for doc_id in range(150):
        copy = list(base)
        for at in draw.sample(range(300), draw.choice([3, 4, 5, 6, 7])):
            copy[at] = f"new{draw.randrange(2000)}"
        rows.append((doc_id, " ".join(copy)))
    compared = []

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirm(pairs, *args)

    confirm = module.confirm
    monkeypatch.setattr(module, "confirm", counted)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()
    sets = {d: shingles(t, 3) for d, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = plain_components(sets, links)
    assert 10 < len(set(expected.values())) < 140
    assert {r.doc_id: r.component_id for r in got} == expected
    assert sum(compared) <= 2 * len(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    nodes = {n for link in links for n in link}
    assert got == {n: c for n, c in plain_components(nodes, links).items() if n != c}


def test_rows_without_an_id_stay_and_repeated_ids_count_once(spark):
    rows = [(None, "one two three four five six"), (None, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six")]
    rows += [(3, "seven eight nine ten eleven")] * 3 + [(4, "another text")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 3, 4]
