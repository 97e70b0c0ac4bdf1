"""Packed sequences: whole documents, no gaps, and as few sequences as an exhaustive search finds."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from regframe.llm import bin_completion, packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

#: Made-up texts, some of which need the library's own normalisation.
TEXTS = [
    None,
    "",
    " \n\t",
    "Plain words, DON'T they'll ''s 'Sam 1234 ²½ a.b,c!?'t",
    "ÀÉÎ ß ÿ Ÿ ŉ ª º µ × ÷ \x85 \xa0 \x1c x\x00y",
    "<|endoftext|>A <|startoftext|> <| b |>",
    "İstanbul ΑΣ Σ é 日本語 Ⱥ 🙂",
    "same text",
    "same text",
    "word " * 5000,
    "a" * 3000 + " end",
]


def used(plan):
    return sum(times for _, times in plan)


def check_plan(plan, counts, capacity):
    packed = Counter()
    for filling, times in plan:
        assert times > 0
        assert sum(size * n for size, n in filling) <= capacity
        for size, n in filling:
            packed[size] += n * times
    assert packed == Counter(counts)


def fewest(items, capacity):
    """The least number of bins, by trying every way."""
    best = len(items)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= items[i]:
                rest = list(rooms)
                rest.remove(room)
                go(i + 1, [*rest, room - items[i]])
        go(i + 1, [*rooms, capacity - items[i]])

    go(0, [])
    return best


def test_plans_are_as_short_as_an_exhaustive_search_finds():
    chance, better = random.Random(5), 0
    for _ in range(400):
        capacity = chance.choice([10, 20, 31])
        items = sorted((chance.randint(1, capacity) if chance.random() < 0.3 else chance.randint(2, capacity // 2) for _ in range(chance.randint(1, 11))), reverse=True)
        counts = Counter(items)
        plan, first = bin_completion.pack_lengths(counts, capacity), bin_completion.best_fit(counts, capacity)
        check_plan(plan, counts, capacity)
        check_plan(first, counts, capacity)
        assert bin_completion.least_bins(counts, capacity) <= fewest(items, capacity) == used(plan) <= used(first)
        better += used(plan) < used(first)
    assert better


def test_best_fit_equals_placing_one_item_after_the_other():
    chance = random.Random(6)
    for _ in range(100):
        items = sorted((chance.randint(1, 60) for _ in range(150)), reverse=True)
        rooms = []
        for item in items:
            room = min((r for r in rooms if r >= item), default=None)
            if room is None:
                rooms.append(100 - item)
            else:
                rooms[rooms.index(room)] -= item
        assert used(bin_completion.best_fit(Counter(items), 100)) == len(rooms)


def test_large_counts_and_wrong_lengths():
    counts = {n: 10**9 + n for n in range(1, 2049)}
    plan = bin_completion.pack_lengths(counts, 2048, most_steps=100)
    check_plan(plan, counts, 2048)
    assert bin_completion.pack_lengths({}, 10) == []
    with pytest.raises(ValueError, match="from 1 to 10"):
        bin_completion.pack_lengths({11: 1}, 10)


def test_documents_keep_their_tokens_and_sequences_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 10)
    library = Tokenizer.from_file(PATH)
    texts = TEXTS + [f"text number {i % 5} " * (i % 40) for i in range(200)]
    rows = [(None if i % 50 == 49 else i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string")
    pieces = packing.document_pieces(docs, PATH, most=256)
    got = packing.pack(packing.stored(pieces, "pieces"), 256).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.tokens) == 4 * r.length
        whole[r.doc_id].append((r.piece, r.start, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        if i is not None:
            ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
            assert sorted(whole[i]) == [(k, at, ids[at : at + 256]) for k, at in enumerate(range(0, len(ids), 256))], text
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) == -(-sum(r.length for r in got) // 256)
    assert packing.pack(pieces.limit(0), 256).collect() == []


def test_a_full_cache_changes_nothing(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    encoder, library = packing.WordEncoder(packing.read_vocabulary(PATH)), Tokenizer.from_file(PATH)
    for text in ["one two three four", "four five", "x" + "".join(f" a{chr(c)}b{chr(c)} {chr(c)}" for c in range(0x180) if chr(c) != "İ")]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
