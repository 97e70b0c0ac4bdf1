"""Aligned tokens against a plain alignment of both libraries' own tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from regframe.llm import token_alignment
from regframe.llm.bpe import byte_alphabet
from regframe.llm.perfect_hash import PerfectHash

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

#: Made-up texts that the two tokenizers cut differently.
TEXTS = [
    None,
    "",
    " ",
    "\n",
    "Tokenization, re-tokenization and don'ts: 12345 apples.",
    "Tokenization, re-tokenization and don'ts: 12345 apples.",
    " two  spaces   and a tab\t, \r\n\r\n then\n\n  lines \n",
    "f();\r\n\tg(x) {\r\n} \x00 \x1c \xa0 x\xa0 y 　z  w",
    "a▁b has a sign that one side reads as a space",
    "<|endoftext|> <s> </s> <unk> <0x0A>",
    "日本語のテキスト и русский текст 🙂🙂 é ﬁ ½",
    "long" * 2000 + " " * 300 + "ends here ",
    *(f"word{i} says the same thing as word{i % 7}\n" for i in range(60)),
]


def plain(texts):
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    to_byte = {c: i for i, c in enumerate(byte_alphabet())}
    spelled_a = lambda i: bytes(to_byte[c] for c in a.id_to_token(i))
    spelled_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        right = text and b"".join(map(spelled_a, ids_a)) == b"".join(map(spelled_b, ids_b)) == (" " + text).encode()
        if not right:
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(spelled_a(i)) for i in ids_a]).tolist(), np.cumsum([len(spelled_b(i)) for i in ids_b]).tolist()
        links, i, j = [], 0, 0
        while i < len(ids_a):
            links.append((ids_a[i], ids_b[j]))
            end_a, end_b = ends_a[i], ends_b[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        groups, start_a, start_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            stop_a, stop_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[start_a:stop_a])) + "|" + ",".join(map(str, ids_b[start_b:stop_b])))
            start_a, start_b = stop_a, stop_b
        counts.update(set(links))
        rows.append((ids_a, ids_b, groups, links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for ids_a, ids_b, groups, links in rows:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best = sum(counts[x] == best[x[0]] for x in links)
        yield len(ids_a), len(ids_b), len(groups), len(links), n_best, sum(counts[x] for x in links), digest


def rows_of(df):
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_a string, pairs string").repartition(5, "doc_id")


def test_equals_a_plain_alignment(docs):
    assert rows_of(token_alignment.align_tokens(docs, *PATHS)) == dict(enumerate(plain(TEXTS)))


def test_many_tasks_blocks_and_full_caches_change_nothing(docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN", 2)
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 200)
    assert rows_of(token_alignment.align_tokens(docs, *PATHS)) == dict(enumerate(plain(TEXTS)))
    pairs = token_alignment.PairLinks((token_alignment.read_vocabulary(PATHS[0]), open(PATHS[1], "rb").read()))
    expected = [x.tolist() for x in pairs.of(TEXTS)]
    monkeypatch.setattr(token_alignment, "CACHED_PIECES", 3)
    assert [x.tolist() for t in TEXTS for x in pairs.of([t])] == expected


def test_texts_are_tokenized_once(docs, spark, tmp_path):
    """Totals are looked up for stored pairs, so the result doesn't read the texts again."""
    docs.write.parquet(str(tmp_path / "docs"))
    result = token_alignment.align_tokens(spark.read.parquet(str(tmp_path / "docs")), *PATHS)
    assert not [file for file in result.inputFiles() if str(tmp_path) in file]
    assert rows_of(result) == dict(enumerate(plain(TEXTS)))


def test_empty_table_and_null_ids(docs, spark):
    assert token_alignment.align_tokens(docs.limit(0), *PATHS).collect() == []
    twice = spark.createDataFrame([(None, "some text"), (None, "other text"), (1, "some text"), (1, "some text")], "doc_id bigint, text string")
    got = token_alignment.align_tokens(twice, *PATHS).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(plain(["some text", "other text", "some text", "some text"]))


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 60, 20_000))
    numbers = PerfectHash.of(keys).numbers(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))
    assert len(PerfectHash.of(keys[:0])) == 0
    with pytest.raises(ValueError, match="repeat"):
        PerfectHash.of(np.array([1, 2, 1]))
