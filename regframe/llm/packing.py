"""Documents packed into training sequences of a fixed number of tokens.

Each document is encoded and ended with a mark. Only documents longer than a sequence are cut,
into full sequences and a rest. How many pieces there are of each length is counted in Spark; the
plan made from these counts has a bounded size, whatever the corpus. Each piece is then numbered
among those of its length, and its number says where the plan puts it.

Null texts are empty and consist of the mark alone. Rows that share an id are packed each on
their own.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regframe.llm.bin_completion import Plan, pack_lengths
from regframe.llm.blocks import small_batches
from regframe.llm.bpe import read_vocabulary
from regframe.llm.tables import read_corpus, stored
from regframe.session import ship_package

SEQUENCE_TOKENS = 2048
END = 0
CACHED_WORDS = 500_000
#: Pieces that are numbered in one group, about.
NUMBERED_TOGETHER = 10_000

#: The vocabulary's split of lower-case texts whose letters are below U+0180.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼-¾", " \t-\r\x85\xa0"
LATIN_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_L}]+|[{_N}]|[^{_S}{_L}{_N}]+")
#: What needs the library itself: other letters, one whose small form has two signs, special tokens.
NOT_PLAIN = re.compile("[^\x00-ſ]|İ|<\\|")


class WordEncoder:
    """Encodes texts with a vocabulary whose words end in ``</w>``, each distinct word once."""

    def __init__(self, vocabulary: str) -> None:
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        size = self.library.get_vocab_size()
        self.ends = np.array([(self.library.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode words side by side; each ends where its last token does."""
        lines = [" ".join(words[at : at + 200]) for at in range(0, len(words), 200)]
        ids = [np.array(x.ids, dtype="<u4") for x in self.library.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate(ids)
        stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        raw = ids.tobytes()
        self.known.update(zip(words, [raw[i:j] for i, j in zip([0, *stops[:-1]], stops, strict=True)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit numbers."""
        words = [None if NOT_PLAIN.search(t) else LATIN_WORDS.findall(t.lower()) for t in texts]
        new = set().union(*(own for own in words if own))
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
        if new := list(new.difference(self.known)):
            self.learn(new)
        odd = [t for t, own in zip(texts, words, strict=True) if own is None]
        odd = iter(self.library.encode_batch_fast(odd, add_special_tokens=False))
        return [
            np.array(next(odd).ids, dtype="<u4").tobytes() if own is None else b"".join(map(self.known.__getitem__, own))
            for own in words
        ]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return WordEncoder(vocabulary)


def document_pieces(
    docs: DataFrame, vocabulary_path: str, most: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's tokens and end mark, in pieces of at most ``most`` tokens.

    ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``, and
    ``tokens``, the ids as little-endian unsigned 32-bit numbers.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches):
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [x + END.to_bytes(4, "little") for x in _encoder(shared.value).encode(texts)]
            pieces = [x[at : at + 4 * most] for x in ids for at in range(0, len(x), 4 * most)]
            row = np.repeat(np.arange(len(ids)), [-(-len(x) // (4 * most)) for x in ids])
            piece = np.arange(len(row)) - np.searchsorted(row, row)
            length = np.array([len(x) // 4 for x in pieces])
            columns = [batch.column(0).take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), piece * most, length))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], ["id", "piece", "start", "length", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(id_col, text_col).mapInArrow(run, f"`id` {kind}, piece int, start bigint, length bigint, tokens binary")
    return pieces.withColumnRenamed("id", id_col)


def places(plan: Plan) -> dict[str, np.ndarray]:
    """Where the items of each length go: from number ``first`` on, ``copies`` to a sequence, from
    sequence ``sequence`` on, the first of them at ``offset``. Sorted by length and number."""
    rows, numbered, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length, copies in filling:
            first = numbered.get(length, 0)
            rows.append((length, first, copies, sequence, offset))
            numbered[length] = first + copies * times
            offset += copies * length
        sequence += times
    columns = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
    return dict(zip(["length", "first", "copies", "sequence", "offset"], columns, strict=True))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, in as few sequences as are found.

    ``length`` must be from 1 to ``capacity``. The other columns only settle the order, so rows
    that are equal in all of them are interchangeable. ``pieces`` is read several times: store it
    if it is costly to make.
    """
    others = [F.col(f"`{c}`") for c in pieces.columns]
    groups = 1 + pieces.count() // NUMBERED_TOGETHER
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*others), F.lit(groups)))
    sizes = stored(dealt.groupBy("length", "_group").count(), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    ship_package(pieces.sparkSession)
    at = pieces.sparkSession.sparkContext.broadcast(places(pack_lengths(counts, capacity)))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        plan, length, number = at.value, length.to_numpy(), number.to_numpy()
        row = np.searchsorted(plan["length"] << 40 | plan["first"], length << 40 | number, side="right") - 1
        number = number - plan["first"][row]
        sequence = plan["sequence"][row] + number // plan["copies"][row]
        return pd.DataFrame({"sequence_id": sequence, "offset": plan["offset"][row] + number % plan["copies"][row] * length})

    before = F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*others))
    numbered = dealt.withColumn("_own", own).join(sizes.withColumn("_before", before).drop("count"), ["length", "_group"])
    place = placed(F.col("length").cast("bigint"), (F.col("_before") + F.col("_own") - 1).cast("bigint"))
    return numbered.withColumn("_place", place).select(*others, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens.

    ``ids_crc32`` is the checksum of a piece's ids. The vocabulary is ``word_bpe_49k.json`` in
    ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = document_pieces(read_corpus(spark, folder, "documents"), path)
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), "document-pieces"))
