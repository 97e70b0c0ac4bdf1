"""BPE tokens against the tokenizers library, and texts against their own round trip."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from regframe.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

#: Made-up texts that are hard to split or to merge.
TEXTS = [
    None,
    "",
    " ",
    "Plain words, don't they'll I'VE 12345 ²½Ⅷ.",
    "a  b   c\n d\n\n  e \t f\r\n",
    " x   y z \x85 \x1c q",
    "<|endoftext|>a<|endoftext|><|endoftext|> b <|endoftext|",
    "ça été où 日本語 テスト 🙂🙂 é \x00 �",
    "a" * 3000,
    "ab" * 900 + " " * 700 + "é" * 500,
    "same text",
    "same text",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_and_texts_equal_the_library(library):
    codec = bpe.ByteBpe(bpe.read_vocabulary(PATH))
    texts = [t or "" for t in TEXTS] + [f"x{chr(c)}y {chr(c)}{chr(c)} {chr(c)}1" for c in range(0x3100)]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text[:20])
        assert codec.decode(np.array(expected, dtype=np.int64)) == library.decode(expected, skip_special_tokens=False)


def test_a_full_cache_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 5)
    codec = bpe.ByteBpe(bpe.read_vocabulary(PATH))
    for text in ["one two three four five six", "six five nine ten", "one two"]:
        (ids,) = codec.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_digests_and_round_trip_in_spark(spark, library):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    got = {r.doc_id: r for r in bpe.round_trip_digests(docs, PATH).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    back = bpe.decode_documents(bpe.encode_documents(docs, PATH), PATH)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.encode_documents(docs.limit(0), PATH).collect() == []
