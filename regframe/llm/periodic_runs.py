"""Stretches of text that repeat the same words again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are the same), at
least ``TIMES`` periods and ``LEAST`` words long, that no neighbouring word extends.

Three words in a row that belong to a run occur in it three times or more. So what may hold runs
is first narrowed down to stretches where that is so, which are few in ordinary text. These get a
suffix tree each way. Every run holds a word sequence that is smaller than all its own endings, in
one of two orders of the words, and no longer one starts there. Each such sequence is a candidate
and is extended both ways by common prefixes.

Words are parted by ASCII white space. Null and empty texts have no words and no runs. Rows that
share an id are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regframe.llm.suffix_tree import CommonPrefixes, SuffixTree
from regframe.session import ship_package

TIMES, LEAST = 4, 6
#: Bytes of text whose words are looked at together, unless one text is longer.
BLOCK_BYTES = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def repetitive(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches that may hold runs. ``text`` numbers each word's text, in order."""
    at, stretch = np.arange(len(words)), text
    while len(at) >= LEAST:
        three = np.flatnonzero((at[2:] == at[:-2] + 2) & (stretch[2:] == stretch[:-2]))
        word = words[at].astype(np.uint64)
        key = stretch[three].astype(np.uint64)
        for k in range(3):
            key = (key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + word[three + k]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else order
        often = np.repeat(np.diff(np.append(first, len(key))) >= 3, np.diff(np.append(first, len(key))))
        keep = np.zeros(len(at) + 2, dtype=bool)
        for k in range(3):
            keep[three[order[often]] + k] = True
        keep = keep[: len(at)]
        new = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(stretch) != 0) | (keep[1:] != keep[:-1])))
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(at)))
        keep &= np.repeat(length >= LEAST, length)
        if keep.all():
            return at[begin], at[begin] + length
        at, stretch = at[keep], np.cumsum(new)[keep]
    return at[:0], at[:0]


def longest_lyndon(rank: np.ndarray) -> np.ndarray:
    """For each start, the length of the longest sequence that is smaller than all its endings: it
    reaches up to the next smaller suffix."""
    rank, length = rank.tolist(), [0] * len(rank)
    smaller: list[int] = []
    for i in range(len(rank) - 1, -1, -1):
        own = rank[i]
        while smaller and rank[smaller[-1]] > own:
            smaller.pop()
        length[i] = (smaller[-1] if smaller else len(rank)) - i
        smaller.append(i)
    return np.array(length, dtype=np.int64)


def runs_of(stretches: list[np.ndarray]) -> np.ndarray:
    """Runs in number sequences, a row each: sequence, start, length and period, in this order."""
    ends = np.cumsum([len(s) + 1 for s in stretches])  # each is followed by a mark of its own
    marks = len(stretches)
    numbers = np.unique(np.concatenate(stretches), return_inverse=True)[1] + marks
    joined = np.zeros(ends[-1], dtype=np.int64)
    joined[ends - 1] = np.arange(marks)
    is_word = np.ones(len(joined), dtype=bool)
    is_word[ends - 1] = False
    joined[is_word] = numbers
    signs = int(joined.max()) + 1
    tree = SuffixTree(joined.tolist())
    up = np.arange(signs)
    down = np.where(up < marks, up, signs + marks - up)
    suffixes, common = tree.walk(up)
    after = CommonPrefixes(suffixes, common)
    other = np.empty(len(joined), dtype=np.int64)
    other[tree.walk(down)[0]] = np.arange(len(joined))
    del tree
    backwards = np.append(joined[:-1][::-1], joined[-1])  # the last mark stays at the end
    before = CommonPrefixes(*SuffixTree(backwards.tolist()).walk(up))

    found = []
    sequence = np.searchsorted(ends, np.arange(len(joined)), side="right")
    begin = np.concatenate(([0], ends[:-1]))[sequence]
    room = ends[sequence] - 1 - begin
    for rank in (after.rank, other):
        period = longest_lyndon(rank)
        i = np.flatnonzero(is_word & (period * TIMES <= room))
        q = period[i]
        right = after.of(i, i + q)
        left = np.zeros(len(i), dtype=np.int64)
        inner = np.flatnonzero(i > 0)
        mirrored = len(joined) - 2 - (i[inner] - 1)
        left[inner] = before.of(mirrored, mirrored - q[inner])
        length = left + q + right
        long = length >= np.maximum(LEAST, TIMES * q)
        found.append(np.stack([sequence[i], i - left - begin[i], length, q], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def document_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text its runs (start, length, period) and its words without repetitions."""
    words = [t.split() for t in texts]
    every = [w for own in words for w in own]
    numbers = dict(zip(dict.fromkeys(every), range(len(every)), strict=False))
    every = np.fromiter(map(numbers.__getitem__, every), dtype=np.int64, count=len(every))
    text = np.repeat(np.arange(len(words)), [len(own) for own in words])
    begin, end = repetitive(every, text)
    runs = np.zeros((0, 4), dtype=np.int64)
    if len(begin):
        runs = runs_of([every[i:j] for i, j in zip(begin.tolist(), end.tolist(), strict=True)])
    first = np.searchsorted(text, np.arange(len(words)))
    of_text = text[begin[runs[:, 0]]]
    runs[:, 1] += begin[runs[:, 0]] - first[of_text]
    cuts = np.searchsorted(of_text, np.arange(len(words) + 1))
    for own, i, j in zip(words, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        found = runs[i:j, 1:]
        found = found[np.lexsort((found[:, 2], found[:, 0]))]
        if len(found):
            change = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        yield found, b" ".join(own)


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each document: ``id_col``, its ``runs`` by start and period, and ``collapsed``.

    ``start`` is a word number from 0. ``collapsed`` holds the words, parted by one space, without
    those that any run contains after its first period.
    """
    ship_package(docs.sparkSession)
    kind_of_runs = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            at = 0
            while at < len(texts):
                block, held, first = [], 0, at
                while at < len(texts) and (not block or held < BLOCK_BYTES):
                    block.append((texts[at].as_py() or "").encode())
                    held += len(block[-1])
                    at += 1
                found, collapsed = zip(*document_runs(block), strict=True)
                ends = np.cumsum([0, *map(len, found)])
                flat = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], fields=list(kind_of_runs.value_type))
                columns = [ids.slice(first, at - first), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([c.decode() for c in collapsed], pa.string())], ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(run, f"`id` {kind}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def summarized_runs(found: DataFrame) -> DataFrame:
    """The number of runs, the one with most periods (then the first, then the shortest period),
    and digests of all runs and of the collapsed text. ``found`` is from ``find_periodic_runs``."""
    key = "struct(r.length / r.period AS times, -r.start AS start, -r.period AS period, r.length AS length)"
    best = f"array_max(transform(runs, r -> {key}))"
    lines = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')"
    return found.withColumn("_best", F.expr(best)).selectExpr(
        *(f"`{c}`" for c in found.columns if c not in ("runs", "collapsed")),
        "CAST(size(runs) AS bigint) AS n_runs",
        "-_best.start AS start",
        "_best.length AS length",
        "-_best.period AS period",
        "1000 * _best.length DIV -_best.period AS exponent_milli",
        f"sha2({lines}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
