"""Removal of passages that stand earlier in the corpus, by longest previous factors.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier. To ask that of
every position, the texts would have to be sorted by all their suffixes together. Instead:

1. Each text is cut into pieces. The least hash of a ``GRAM`` in a window of ``LENGTH`` bytes is
   the window's anchor, and a piece is a run of windows with the same anchor. Equal windows
   have equal anchors wherever they stand, so only pieces with a common anchor can repeat each
   other.
2. Of pieces that are equal as a whole, all but the first go. That settles long copies without
   looking at their bytes again.
3. First pieces whose anchor also has other pieces, such as those at the edge of a copied
   passage, are compared by their suffixes: sorted, with the length that neighbours share. For
   each position, the previous and the next smaller position in suffix order give its longest
   earlier match; one of ``LENGTH`` bytes or more removes the window.
4. An anchor with over ``MANY`` different pieces would make one task too large. The windows of
   those pieces are grouped by their bytes, and all but the first of each group go.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regframe.llm.blocks import Block, mix, powers, prefix_hashes, text_blocks
from regframe.llm.tables import read_corpus, stored
from regframe.operators.order import store_ranked
from regframe.session import fresh_path, ship_package

LENGTH, GRAM = 100, 24
#: Pieces of one anchor that a task compares at most; their windows take about 150 MB.
MANY = 20_000
PIECES_IN_TASK = 4000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours, from running minima of blocks in both directions."""
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def cut_pieces(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash of the whole bytes, and first and last window start of each piece of a block."""
    n = len(block.data)
    starts = np.arange(max(0, n - LENGTH + 1))
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    starts = starts[starts + LENGTH <= block.offsets[text + 1]]
    if not len(starts):
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), starts, starts)
    sums, inverse = prefix_hashes(block.data), powers(n + 1)[1]
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: n - GRAM + 1])
    bits = np.uint64(n.bit_length())  # the place stands in the low bits, so that the first of equal hashes wins
    placed = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_minimum(placed, LENGTH - GRAM + 1) & ((np.uint64(1) << bits) - np.uint64(1)))[starts].astype(np.int64)
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(opens)
    first, last = starts[at], starts[np.append(at[1:], len(starts)) - 1]
    return grams[anchor[at]], mix((sums[last + LENGTH] - sums[first]) * inverse[first]), first, last


def longest_previous_factors(order: list[int], common: list[int]) -> np.ndarray:
    """For each position, the longest string that starts there and at a smaller position.

    ``order`` has the positions in suffix order and ``common[i]`` the length that suffix ``i``
    shares with the one before it. A position leaves the stack when the next smaller position
    comes; below it then stands the previous smaller one.
    """
    longest = np.zeros(len(order), dtype=np.int64)
    stack: list[tuple[int, int]] = []
    for position, shared in zip([*order, -1], [*common, 0], strict=True):
        while stack and stack[-1][0] > position:
            own, with_previous = stack.pop()
            longest[own] = max(with_previous, shared)
            shared = min(with_previous, shared)
        stack.append((position, shared))
    return longest


def sort_suffixes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order by the first LENGTH bytes, and the bytes (LENGTH at most) shared with the one before."""
    eight = np.zeros(len(data) - 7, dtype=np.uint64)
    for k in range(8):
        eight = eight << np.uint64(8) | data[k : k + len(eight)]
    at = [*range(0, LENGTH - 7, 8), LENGTH - 8]
    keys = [eight[starts + k] for k in at]
    order = np.lexsort(keys[::-1])
    common = np.full(len(starts), LENGTH, dtype=np.int64)
    common[:1] = 0
    for k, key in zip(at[::-1], keys[::-1], strict=True):
        differs = key[order[1:]] ^ key[order[:-1]]
        some = np.flatnonzero(differs)
        same = sum((differs[some] >> np.uint64(64 - 8 * b) == 0).astype(np.int64) for b in range(1, 8))
        common[some + 1] = k + same
    return order, common


def _pieces(docs: DataFrame) -> DataFrame:
    """One row for each different piece of each document, with the starts of its later copies there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                anchor, whole, first, last = cut_pieces(block)
                text = np.searchsorted(block.offsets, first, side="right") - 1
                order = np.lexsort((first, whole, text))
                fresh = np.ones(len(order), dtype=bool)
                fresh[1:] = (whole[order][1:] != whole[order][:-1]) | (text[order][1:] != text[order][:-1])
                own, at = order[fresh], first - block.offsets[text]
                ends = np.cumsum(~fresh)[np.append(np.flatnonzero(fresh)[1:], len(order)) - 1] if len(order) else np.zeros(0, int)
                again = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(at[order[~fresh]], pa.int32()))
                columns = [anchor[own].view(np.int64), whole[own].view(np.int64), ids[block.first + text[own]]]
                columns += [at[own].astype(np.int32), (last - first)[own].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), again], ["anchor", "whole", "doc_id", "at", "more", "again"])

    schema = "anchor bigint, whole bigint, doc_id bigint, at int, more int, again array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _marks(docs: DataFrame) -> DataFrame:
    """Per document, spans that repeat earlier pieces, and pieces that have to be compared."""
    pieces = _pieces(docs).repartition("anchor")
    copies = Window.partitionBy("anchor", "whole").orderBy("doc_id")
    first = pieces.withColumn("first", F.row_number().over(copies) == 1)
    kinds = F.sum(F.col("first").cast("int")).over(Window.partitionBy("anchor"))
    marked = first.withColumn("kinds", kinds).filter(~F.col("first") | (F.col("kinds") > 1) | (F.size("again") > 0))
    end = F.col("more") + LENGTH
    starts = F.when(F.col("first"), F.col("again")).otherwise(F.array_append("again", F.col("at")))
    unsure = F.when(F.col("first") & (F.col("kinds") > 1), F.struct("anchor", "at", end.alias("length"), (F.col("kinds") > MANY).alias("many")))
    per_document = marked.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.transform(starts, lambda s: F.struct(s.alias("start"), (s + end).alias("end"))))).alias("gone"),
        F.collect_list(unsure).alias("unsure"),
    )
    return stored(per_document, "piece-marks")


def _unsure_pieces(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """The bytes of the pieces that have to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = []
                for doc, text, unsure in zip(*(c.slice(k, 500).to_pylist() for c in batch.columns), strict=True):
                    data = text.encode()
                    rows += [(u["anchor"], doc, u["at"], u["many"], data[u["at"] : u["at"] + u["length"]]) for u in unsure]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "at", "many", "piece"])

    near = texts.join(marks.select("doc_id", "unsure"), "doc_id", "left").filter(F.size("unsure") > 0)
    return near.select("doc_id", "text", "unsure").mapInArrow(run, "anchor bigint, doc_id bigint, at int, many boolean, piece binary")


def _compare_suffixes(table: pa.Table) -> pa.Table:
    """Spans of windows whose longest previous factor has at least LENGTH bytes."""
    table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")])
    pieces = table["piece"].to_pylist()
    sizes = np.array([len(p) for p in pieces])
    windows = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(pieces)), windows)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    order, common = sort_suffixes(np.frombuffer(b"".join(pieces), np.uint8), (np.cumsum(sizes) - sizes)[row] + inside)
    gone = np.flatnonzero(longest_previous_factors(order.tolist(), common.tolist()) >= LENGTH)
    opens = np.ones(len(gone), dtype=bool)
    opens[1:] = (gone[1:] != gone[:-1] + 1) | (row[gone[1:]] != row[gone[:-1]])
    at = np.flatnonzero(opens)
    first, last = gone[at], gone[np.append(at[1:], len(gone)) - 1] if len(gone) else gone
    start = table["at"].to_numpy()[row[first]]
    columns = [table["doc_id"].to_numpy()[row[first]], (start + inside[first]).astype(np.int32), (start + inside[last] + LENGTH).astype(np.int32)]
    return pa.table([pa.array(c) for c in columns], names=["doc_id", "start", "end"])


def repeated_spans(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Spans of compared pieces that stand earlier: ``doc_id``, ``start`` and ``end`` in bytes."""
    total = marks.agg(F.sum(F.size("unsure"))).first()[0] or 0
    pieces = _unsure_pieces(texts, marks)
    task = F.pmod(F.xxhash64("anchor"), F.lit(math.ceil(total / PIECES_IN_TASK) or 1))
    few = pieces.filter(~F.col("many")).select("doc_id", "at", "piece", task.alias("task"))
    few = few.groupBy("task").applyInArrow(_compare_suffixes, "doc_id bigint, start int, end int")
    place = F.explode(F.sequence(F.lit(0), F.length("piece") - LENGTH)).alias("k")
    each = pieces.filter("many").select("doc_id", "at", "piece", place)
    each = each.select(F.substring("piece", F.col("k") + 1, F.lit(LENGTH)).alias("bytes"), "doc_id", (F.col("at") + F.col("k")).alias("start"))
    earliest = each.groupBy("bytes").agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
    later = each.join(earliest, "bytes").filter(F.struct("doc_id", "start") > F.col("earliest"))
    return few.unionByName(later.select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document's text without the passages of ``LENGTH`` bytes or more that stand earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same one. Rows
    that share an id are documents of their own, in the order of their texts, and those without
    an id come last.
    Matches never cross documents, may overlap, and are judged on the texts as given. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept binary``, the remaining bytes, which may end inside a character. A null text is empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        return _without_repeats(docs)
    ranked = store_ranked(docs, [F.asc_nulls_last("doc_id"), F.col("text")], fresh_path(docs.sparkSession, "numbered-documents"), "_row")
    found = _without_repeats(ranked.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    return ranked.select("_row", "doc_id").join(found, "_row").drop("_row")


def _without_repeats(texts: DataFrame) -> DataFrame:
    """``remove_repeats`` for texts whose ``doc_id`` is never null and never repeats."""
    ship_package(texts.sparkSession)
    marks = _marks(texts)
    texts = texts.repartition("doc_id")  # both joins below read this one shuffle
    found = repeated_spans(texts, marks).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    spans = marks.select("doc_id", "gone").join(found, "doc_id", "left")
    spans = spans.select("doc_id", F.concat("gone", F.coalesce("found", F.array().cast("array<struct<start:int,end:int>>"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part, rows = batch.slice(k, 200), []
                for text, spans in zip(part.column(1).to_pylist(), part.column(2), strict=True):
                    data = np.frombuffer(text.encode(), dtype=np.uint8)
                    edges = np.zeros(len(data) + 1, dtype=np.int64)
                    if spans.is_valid:
                        start, end = spans.values.flatten()
                        np.add.at(edges, start.to_numpy(), 1)
                        np.add.at(edges, end.to_numpy(), -1)
                    gone = np.cumsum(edges) > 0
                    kept = data[~gone[:-1]].tobytes()
                    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                    rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
                columns = [part.column(0), *map(pa.array, zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand earlier, as counts and a digest."""
    return remove_repeats(read_corpus(spark, folder, "documents")).drop("kept")
