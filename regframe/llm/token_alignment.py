"""How the tokens of two tokenizers match on the same texts.

Both tokenizers encode each text, and their tokens are laid over the same bytes. Offsets where
both end a token cut the tokens into groups; tokens of the two sides whose bytes overlap are
linked. How many documents link a pair of ids tells which ids stand for each other.

Each text is tokenized and aligned once, and its distinct linked pairs are stored with its digest. A
pass over the stored pairs counts them, task by task. The distinct pairs get a minimal perfect hash,
in shards. Tasks' counts become dense vectors in the hash's order, which are added up as a tree,
``FAN`` at a time. A last pass looks each document's pairs up, checking each key. The totals are sent
to the tasks in blocks of at most ``BLOCK_PAIRS`` pairs: one block for most corpora, else one more
pass for each further block.

Both tokenizers always end a token before a space or a line feed that follows a character that
is no white space, so a text can be cut there and each distinct piece aligned once.

Texts that are null or empty, or whose pieces don't spell the text (say, because a character
was normalised), have no tokens. Rows that share an id are documents of their own.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe.llm.blocks import small_batches
from regframe.llm.bpe import ByteBpe, read_vocabulary
from regframe.llm.perfect_hash import PerfectHash, mixed
from regframe.llm.tables import read_corpus, stored
from regframe.session import ship_package

#: Pieces start at a space or line feed after a character that is no white space.
PIECES = re.compile(r"\s*+\S++(?:[^\S \n]\s*+\S++)*+(?:[^\S \n]\s*+\Z)?|\s++")

SHARDS = 64
#: Vectors that one task adds up.
FAN = 32
#: Pairs whose totals are sent to the tasks at once, about 35 bytes each.
BLOCK_PAIRS = 4_000_000
#: Pieces that a worker keeps, and pairs that it counts before it hands them on.
CACHED_PIECES, HELD_PAIRS = 600_000, 4_000_000
#: Pieces that are encoded as one text.
PIECES_IN_LINE = 200

LINKS = "part int, shard int, pairs array<bigint>, counts array<bigint>"
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, a binary, b binary, times binary"
TOTALS = "shard int, part int, sizes array<bigint>, taken binary, pairs array<bigint>, counts array<bigint>"
NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligner:
    """Aligns pieces of text between a byte-level vocabulary (side A) and a sentencepiece model (B)."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        self.a = ByteBpe(vocabulary)
        self.a.specials = None  # their strings are ordinary text here
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in spelled):
            raise ValueError("the model has pieces that go on after a space or line feed")
        self.bytes_b = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelled)
        ]
        self.length_a = np.array([len(x) for x in self.a.bytes_of], dtype=np.int64)
        self.length_b = np.array([len(x) for x in self.bytes_b], dtype=np.int64)
        most = max(len(self.length_a), len(self.length_b))
        self.digits = np.array([str(i) for i in range(most)], dtype="S").view(np.uint8).reshape(most, -1)

    def encode(self, lines: list[list[str]]) -> Iterator[tuple[list[str], np.ndarray, list[int] | None]]:
        """Lines of pieces with their ids on both sides. A line that B can't spell comes in single
        pieces, those that are at fault without ids."""
        joined = ["".join(line) for line in lines]
        # A line feed before the text keeps its first space, which is then cut off with it.
        ids_b = self.b.encode(["\n" + text for text in joined], num_threads=1)
        for line, text, a, b in zip(lines, joined, self.a.encode(joined), ids_b, strict=True):
            if b"".join(map(self.bytes_b.__getitem__, b[2:])) == text.encode():
                yield line, np.frombuffer(a, dtype="<u4"), b[2:]
            elif len(line) == 1:
                yield line, np.zeros(0, dtype="<u4"), None
            else:
                yield from self.encode([[piece] for piece in line])

    def align(self, pieces: list[str]) -> dict[str, np.ndarray | list[bytes]]:
        """For each piece: its numbers of tokens and groups, its groups as text, and its links.

        ``links`` has the pairs of all pieces, id A in the upper 32 bits, and ``n_links`` how many
        of them each piece has. Pieces that B can't spell have -1 tokens.
        """
        if len(self.a.cache) > CACHED_PIECES // 2:
            self.a.cache.clear()
        lines: list[list[str]] = [[]]
        for piece in pieces:  # white space at a piece's end would join with what follows
            lines[-1].append(piece)
            if len(lines[-1]) >= PIECES_IN_LINE or piece[-1].isspace():
                lines.append([])
        lines, ids_a, ids_b = zip(*self.encode([line for line in lines if line]), strict=True)
        bad = np.repeat([b is None for b in ids_b], list(map(len, lines)))
        a = np.concatenate(ids_a).astype(np.int64)
        b = np.array([i for own in ids_b for i in own or ()], dtype=np.int64)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = np.union1d(end_a, end_b)  # each stretch between two ends lies in one token of A and one of B
        links = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        both = np.intersect1d(end_a, end_b, assume_unique=True)
        length = np.array([len(p) if p.isascii() else len(p.encode()) for p in pieces])
        piece_ends = np.cumsum(np.where(bad, 0, length))
        n_a, n_b, n_groups, n_links = (np.diff(np.searchsorted(at, piece_ends, side="right"), prepend=0) for at in (end_a, end_b, both, ends))
        groups = self._groups(a, b, end_a, end_b, both, np.cumsum(n_a + n_b))
        return {"n_a": np.where(bad, -1, n_a), "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "links": links, "groups": groups}

    def _groups(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, both: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Each piece's groups as text; ``stops`` has the tokens up to each piece's end."""
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        text = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), dtype=np.uint8)
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
        for place, ids, group, last in ((place_a, a, group_a, b"|"), (place_b, b, group_b, b";")):
            text[place, :-1] = self.digits[ids]
            text[place, -1] = np.where(np.diff(group, append=-1) != 0, last[0], ord(","))
        stops = np.append(0, np.cumsum(np.count_nonzero(text, axis=1)))[stops].tolist()
        text = text[text != 0].tobytes()
        return [text[i:j] for i, j in zip([0, *stops], stops)]


class PairLinks:
    """The alignments of documents, with the pieces met before kept."""

    def __init__(self, shared: tuple[str, bytes]) -> None:
        self.aligner = Aligner(*shared)
        self.id_types = [np.min_scalar_type(len(n) - 1) for n in (self.aligner.length_a, self.aligner.length_b)]
        self.links: dict[str, bytes] = {}
        self.groups: dict[str, bytes] = {}
        self.numbers: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        found = self.aligner.align(pieces)
        raw, stops = found["links"].tobytes(), (8 * np.cumsum(found["n_links"])).tolist()
        self.links.update((p, raw[i:j]) for p, i, j in zip(pieces, [0, *stops], stops))
        self.groups.update(zip(pieces, found["groups"], strict=True))
        rows = np.stack([found[n] for n in NUMBERS[:4]], axis=1).astype(np.int32)
        raw, step = rows.tobytes(), 4 * rows.shape[1]
        self.numbers.update((p, raw[step * i : step * (i + 1)]) for i, p in enumerate(pieces))

    def alignments(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
        """Each text's first four NUMBERS, its groups as text, and the pairs of all its links."""
        pieces = [PIECES.findall(" " + t) if t else [] for t in texts]
        new = set().union(*pieces)
        if len(self.groups) + len(new) > CACHED_PIECES:
            for kept in (self.links, self.groups, self.numbers):
                kept.clear()
        if new := list(new.difference(self.groups)):
            self.learn(new)
        for own in pieces:
            rows = np.frombuffer(b"".join(map(self.numbers.__getitem__, own)), dtype=np.int32).reshape(-1, 4)
            if len(rows) and rows[:, 0].min() >= 0:
                links = np.frombuffer(b"".join(map(self.links.__getitem__, own)), dtype=np.int64)
                yield rows.sum(axis=0, dtype=np.int64), b"".join(map(self.groups.__getitem__, own))[:-1], links
            else:
                yield np.zeros(4, dtype=np.int64), b"", np.zeros(0, dtype=np.int64)

    def of(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Distinct pairs of each text."""
        return (np.unique(links) for _, _, links in self.alignments(texts))


class PairTotals:
    """How many documents link each pair of some shards, and the highest total of each id on side A."""

    def __init__(self, shards: dict[int, tuple], best: np.ndarray) -> None:
        self.shards = {k: (PerfectHash(sizes, taken), pairs, counts) for k, (sizes, taken, pairs, counts) in shards.items()}
        self.best = best

    def totals(self, pairs: np.ndarray) -> np.ndarray:
        """How many documents link each pair; 0 for pairs of other blocks."""
        out = np.zeros(len(pairs), dtype=np.int64)
        shard = shard_of(pairs)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(SHARDS + 1))
        for k, (numbers, keys, counts) in self.shards.items():
            own = order[cuts[k] : cuts[k + 1]]
            at = numbers.numbers(pairs[own])
            right = (at >= 0) & (keys[at] == pairs[own])
            out[own[right]] = counts[at[right]]
        return out

    def sums(self, pairs: np.ndarray, times: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
        """``n_best`` and ``count_sum`` of documents with ``n`` distinct pairs each."""
        pairs, at = np.unique(pairs, return_inverse=True)
        total = self.totals(pairs)
        stops = np.append(0, np.cumsum(n))
        return [np.diff(np.append(0, np.cumsum(x[at] * times))[stops]) for x in (total == self.best[pairs >> 32], total)]


@lru_cache(maxsize=1)
def _links(shared: Broadcast) -> PairLinks:
    return PairLinks(shared.value)


@lru_cache(maxsize=1)
def _totals(totals: Broadcast) -> PairTotals:
    return PairTotals(*totals.value)


def shard_of(pairs: np.ndarray) -> np.ndarray:
    return (mixed(pairs, 0) % np.uint64(SHARDS)).astype(np.int64)


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs with the sums of their counts."""
    pairs, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return pairs, np.bincount(at, weights=np.concatenate(counts), minlength=len(pairs)).astype(np.int64)


def aligned(docs: DataFrame, tokenizers: Broadcast, id_col: str, text_col: str) -> DataFrame:
    """A row for each document: ``id`` and ``ALIGNED``, where ``a``, ``b`` and ``times`` hold its
    distinct linked pairs and how often it links them."""

    def run(batches):
        for batch in small_batches(batches):
            made = _links(tokenizers)
            numbers, digests, pairs = [], [], []
            for own, groups, links in made.alignments(batch.column(1).to_pylist()):
                numbers.append(own)
                digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
                links, times = np.unique(links, return_counts=True)
                ids = (x.astype(t).tobytes() for x, t in zip((links >> 32, links & 0xFFFFFFFF), made.id_types, strict=True))
                pairs.append((*ids, times.astype(np.uint32).tobytes()))
            columns = [batch.column(0), *map(pa.array, np.stack(numbers, axis=1)), pa.array(digests, pa.string())]
            columns += [pa.array(x, pa.binary()) for x in zip(*pairs, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["id", *NUMBERS[:4], "groups_sha256", "a", "b", "times"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`id` {docs.schema[id_col].dataType.simpleString()}, {ALIGNED}")


def stored_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a batch of aligned documents, how often each is linked, and each document's number of pairs."""
    a, b, times = (batch.column(name).to_pylist() for name in ("a", "b", "times"))
    n = np.array([len(x) // 4 for x in times], dtype=np.int64)
    times = np.frombuffer(b"".join(times), dtype=np.uint32).astype(np.int64)
    raw = [b"".join(x) for x in (a, b)]
    a, b = (np.frombuffer(x, dtype=f"u{len(x) // max(1, len(times)) or 1}").astype(np.int64) for x in raw)
    return a << 32 | b, times, n


def linked_pairs(docs: DataFrame) -> DataFrame:
    """How many aligned documents of each task link each pair, a row for each shard of pairs (``LINKS``)."""

    def run(batches):
        part, pairs, counts, held = TaskContext.get().partitionId(), [], [], 0

        def handed_on():
            keys, n = _summed(pairs, counts)
            shard = shard_of(keys)
            for k in np.unique(shard).tolist():
                own = shard == k
                columns = [pa.array([part], pa.int32()), pa.array([k], pa.int32()), pa.array([keys[own]]), pa.array([n[own]])]
                yield pa.RecordBatch.from_arrays(columns, ["part", "shard", "pairs", "counts"])

        for batch in small_batches(batches):
            own, n = np.unique(stored_pairs(batch)[0], return_counts=True)
            pairs.append(own)
            counts.append(n)
            held += len(own)
            if held > HELD_PAIRS:
                keys, n = _summed(pairs, counts)
                if len(keys) > HELD_PAIRS // 2:
                    yield from handed_on()
                    keys, n = keys[:0], n[:0]
                pairs, counts, held = [keys], [n], len(keys)
        if pairs:
            yield from handed_on()

    return docs.select("a", "b", "times").mapInArrow(run, LINKS)


def pair_totals(links: DataFrame) -> DataFrame:
    """Totals of all pairs (``TOTALS``): a row for each shard, its counts in the order of its hash."""

    def hashed(table):
        keys = table.column("pair").to_numpy()
        made = PerfectHash.of(keys)
        ordered = np.empty(len(keys), dtype=np.int64)
        ordered[made.numbers(keys)] = keys
        columns = [table.column("shard")[:1], [made.sizes], [np.packbits(made.taken).tobytes()], [ordered]]
        return pa.table(columns, names=["shard", "sizes", "taken", "pairs"])

    def dense(sparse, of_shard):
        if not sparse.num_rows:
            return pa.table([[]] * 6, schema=schema)
        row = of_shard.to_pylist()[0] | {"part": sparse.column("part")[0].as_py() // FAN}
        made, keys = opened(row["sizes"], row["taken"]), np.array(row["pairs"], dtype=np.int64)
        total = np.zeros(len(keys), dtype=np.int64)
        for pairs, counts in zip(sparse.column("pairs"), sparse.column("counts"), strict=True):
            pairs = pairs.values.to_numpy()
            at = made.numbers(pairs)
            if not (keys[at] == pairs).all():
                raise ValueError("a pair is not in the hash of its shard")
            total[at] += counts.values.to_numpy()
        return pa.Table.from_pylist([row | {"counts": total}], schema=schema)

    def added(table):
        row = table.slice(0, 1).to_pylist()[0]
        total = sum(counts.values.to_numpy() for counts in table.column("counts"))
        return pa.Table.from_pylist([row | {"part": row["part"] // FAN, "counts": total}], schema=schema)

    many = pa.list_(pa.int64())
    schema = pa.schema(
        [("shard", pa.int32()), ("part", pa.int32()), ("sizes", many), ("taken", pa.binary()), ("pairs", many), ("counts", many)]
    )
    distinct = links.select("shard", F.explode("pairs").alias("pair")).distinct()
    kind = "shard int, sizes array<bigint>, taken binary, pairs array<bigint>"
    hashes = stored(distinct.groupBy("shard").applyInArrow(hashed, kind), "pair-hashes")
    vectors = (links.agg(F.max("part")).first()[0] or 0) // FAN + 1
    group = (F.col("part") / FAN).cast("int")
    each = hashes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(vectors - 1))))
    sums = links.groupBy("shard", group).cogroup(each.groupBy("shard", "part")).applyInArrow(dense, TOTALS)
    while vectors > 1:
        sums = sums.groupBy("shard", group).applyInArrow(added, TOTALS)
        vectors = (vectors - 1) // FAN + 1
    return stored(sums, "pair-totals")


def opened(sizes: list[int], taken: bytes) -> PerfectHash:
    """A hash from its stored columns."""
    return PerfectHash(sizes, np.unpackbits(np.frombuffer(taken, np.uint8), count=sum(sizes)).astype(bool))


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each document: ``id_col``, its NUMBERS and ``groups_sha256``.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` the groups and ``n_links`` the linked pairs of
    tokens. A pair's total is the number of documents that link its ids: ``count_sum`` adds the
    totals of all links, and ``n_best`` counts links whose total is the highest of their id on side
    A. ``groups_sha256`` is the digest of the groups as ``a1,a2|b1;a3|b2,b3``, empty without tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        tokenizers = spark.sparkContext.broadcast((read_vocabulary(vocabulary_path), file.read()))
    rows = stored(aligned(docs, tokenizers, id_col, text_col).withColumn("_row", F.monotonically_increasing_id()), "aligned-documents")
    totals = pair_totals(stored(linked_pairs(rows), "linked-pairs"))
    of_a = totals.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x"))
    of_a = of_a.groupBy(F.shiftright("x.pairs", 32).cast("int").alias("a")).agg(F.max("x.counts").alias("best")).toPandas()
    best = np.zeros(1 + int(of_a["a"].max()) if len(of_a) else 1, dtype=np.int64)  # as long as the vocabulary at most
    best[of_a["a"].to_numpy(dtype=np.int64)] = of_a["best"].to_numpy(dtype=np.int64)
    sizes = {r.shard: r.n for r in totals.select("shard", F.size("pairs").alias("n")).collect()}
    blocks, room = [[]], BLOCK_PAIRS
    for shard, n in sorted(sizes.items()):
        if n > room and blocks[-1]:
            blocks.append([])
            room = BLOCK_PAIRS
        blocks[-1].append(shard)
        room -= n
    each = [_looked_up(rows, totals, best, block) for block in blocks]
    every = each[0]
    if len(each) > 1:
        for more in each[1:]:
            every = every.unionAll(more)
        same = [F.first(c).alias(c) for c in ["id", *NUMBERS[:4], "groups_sha256"]]
        every = every.groupBy("_row").agg(*same, *(F.sum(c).alias(c) for c in NUMBERS[4:]))
    return every.select(F.col("id").alias(id_col), *NUMBERS, "groups_sha256")


def _looked_up(docs: DataFrame, totals: DataFrame, best: np.ndarray, block: list[int]) -> DataFrame:
    """Aligned documents with ``n_best`` and ``count_sum`` from the totals of some shards."""
    shards = {}
    for row in totals.filter(F.col("shard").isin(block)).toArrow().to_batches(max_chunksize=1):
        columns = {name: row.column(name)[0] for name in ("shard", "sizes", "taken", "pairs", "counts")}
        sizes = columns["sizes"].as_py()
        taken = np.unpackbits(np.frombuffer(columns["taken"].as_py(), np.uint8), count=sum(sizes)).astype(bool)
        shards[columns["shard"].as_py()] = (sizes, taken, *(columns[c].values.to_numpy() for c in ("pairs", "counts")))
    shared = docs.sparkSession.sparkContext.broadcast((shards, best))

    same = ["_row", "id", *NUMBERS[:4], "groups_sha256"]

    def run(batches):
        for batch in small_batches(batches):
            sums = map(pa.array, _totals(shared).sums(*stored_pairs(batch)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, same), *sums], [*same, *NUMBERS[4:]])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in same]
    return docs.mapInArrow(run, ", ".join([*kinds, *(f"{c} bigint" for c in NUMBERS[4:])]))


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens of ``byte_bpe_50k.json`` matched with those of ``piece_bpe_32k.model``.

    The files lie in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names.
    """
    top = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_corpus(spark, folder, "documents")
    return align_tokens(docs, os.path.join(top, "byte_bpe_50k.json"), os.path.join(top, "piece_bpe_32k.model"))
