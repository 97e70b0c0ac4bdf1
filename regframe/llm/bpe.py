"""Byte-level BPE encoding and decoding with a published vocabulary.

A word's parts lie side by side in an array, with the merge rank of each neighbouring pair in
a second one. The least rank is merged: its right part's boundary is deleted and the ranks of
the two pairs it touches are looked up anew, until no pair can merge. Many words of one
length go through these steps together, as rows of one matrix. A word of over
``LONG_WORD`` bytes, where scanning for the least rank again and again would cost the square
of its length, keeps its pairs in a heap instead; the merges are the same.

Texts: null is the empty text, which has no tokens. The vocabulary's special tokens are found
in a text as they stand there, as the vocabulary file asks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from regframe.llm.tables import read_corpus
from regframe.session import ship_package

#: The split into words of byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same split for texts in Latin letters only, where the standard library's patterns do and
#: are faster: letters, numbers and white space below U+0250.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", " \t-\r\x85\xa0"
LATIN_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
BEYOND_LATIN = re.compile("[^\x00-ɏ]")

LONG_WORD = 256
NONE = np.int64(1 << 40)
#: Encoded words that a worker keeps at most.
CACHED_WORDS = 600_000


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabulary files: itself if it is
    printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        to_byte = {c: b for b, c in enumerate(alphabet)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.bytes_of[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.first = np.array([ids[c] for c in alphabet], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        made = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbouring parts, NONE where they can't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge_words(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode words of one length, a row each; gives row numbers with their finished parts."""
        rows = np.arange(len(parts))
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            if parts.shape[1] == 1:
                yield rows, parts
                return
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            done = least == NONE
            if done.any():
                yield rows[done], parts[done]
                rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
                if not len(rows):
                    return
            own, width = np.arange(len(rows)), parts.shape[1]
            parts[own, at] = self.made[least]
            keep = np.ones(parts.shape, dtype=bool)
            keep[own, at + 1] = False
            parts = parts[keep].reshape(len(rows), width - 1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[own, at] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            for pair in (at - 1, at):
                some = np.flatnonzero((pair >= 0) & (pair < width - 2))
                pair = pair[some]
                ranks[some, pair] = self.rank(parts[some, pair], parts[some, pair + 1])

    def merge_long_word(self, parts: list[int]) -> list[int]:
        """The same merges for one long word, the least rank taken from a heap."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        ranks = self.rank(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r != NONE]
        heapq.heapify(heap)

        def push(i: int) -> None:
            j = after[i]
            if j >= 0 and (r := int(self.rank(np.array([parts[i]]), np.array([parts[j]]))[0])) != NONE:
                heapq.heappush(heap, (r, i, parts[i], parts[j]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.made[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            if before[i] >= 0:
                push(before[i])
            push(i)
        return [p for p in parts if p >= 0]

    def learn(self, words: set[str]) -> None:
        """Encode words into the cache, as little-endian 32-bit ids."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word) if word.isascii() else len(word.encode()), []).append(word)
        for length, group in by_length.items():
            if length > LONG_WORD:
                for word in group:
                    ids = self.merge_long_word(self.first[list(word.encode())].tolist())
                    self.cache[word] = np.array(ids, dtype="<u4").tobytes()
                continue
            raw = np.frombuffer("".join(group).encode(), dtype=np.uint8).reshape(-1, length)
            for rows, parts in self.merge_words(self.first[raw]):
                ids, step = parts.astype("<u4").tobytes(), 4 * parts.shape[1]
                each = [ids[at : at + step] for at in range(0, len(ids), step)]
                self.cache.update(zip(map(group.__getitem__, rows.tolist()), each, strict=True))

    def split(self, text: str) -> list[str]:
        return (self.words if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text, as little-endian 32-bit numbers.

        Words not met before are encoded together, so pass some hundred texts at a time.
        """
        parts = [self.specials.split(t) if self.specials else [t] for t in texts]
        words = [[p if k % 2 else self.split(p) for k, p in enumerate(own)] for own in parts]
        new = set()
        for own in words:
            new.update(*own[::2])
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
        self.learn(new.difference(self.cache))
        ids = self.cache.__getitem__
        for own in words:
            yield b"".join(
                self.special[p].to_bytes(4, "little") if k % 2 else b"".join(map(ids, p)) for k, p in enumerate(own)
            )

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def read_vocabulary(path: str) -> str:
    """A vocabulary file, which is a few megabytes for any corpus, as text."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _codec(vocabulary: str) -> ByteBpe:
    """This worker's codec, with the words that earlier batches have left in its cache."""
    return ByteBpe(vocabulary)


def _small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids array<int>`` of each row's whole text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches):
        for batch in _small_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [np.frombuffer(x, dtype="<i4") for x in _codec(shared.value).encode(texts)]
            ends = np.cumsum([0, *map(len, ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["id", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`id` {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(tokens: DataFrame, vocabulary_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``id_col`` and the ``text string`` of each row's token ids; null ids give the empty text."""
    ship_package(tokens.sparkSession)
    shared = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches):
        for batch in _small_batches(batches):
            texts = [_codec(shared.value).decode(np.array(x or [], dtype=np.int64)) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    kind = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(id_col, ids_col).mapInArrow(run, f"`id` {kind}, text string").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode each whole text, decode its tokens again, and return digests of both.

    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit numbers) and
    ``decoded_sha256`` (of the decoded text in UTF-8), in lower-case hex, per ``doc_id``.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches):
        for batch in _small_batches(batches):
            codec, rows = _codec(shared.value), []
            for ids in codec.encode([t or "" for t in batch.column(1).to_pylist()]):
                text = codec.decode(np.frombuffer(ids, dtype="<u4"))
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
            n, of_ids, of_text = zip(*rows, strict=True)
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless a
    path is given.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip_digests(read_corpus(spark, folder, "documents"), path)
