"""Benchmark items inside documents, by containment of five-word shingles.

A short item inside a long text has a tiny Jaccard similarity to it, so the search asks how
much of the item the text contains. Items are parted by size. Each has a bottom-k MinHash
sketch, its k least shingle hashes, where k follows from the largest size of its part: a text
that holds the wanted share of an item lacks fewer than k of its shingles, so it holds at
least one of the sketch. Texts that share a sketch value are candidates, and the exact count
of shared shingles decides.

Texts are read once. Only those of their shingles that some item has go on from there.

Words are runs of letters, marks and digits in small letters. An item with fewer than five
words has no shingle and is found nowhere; a null text is an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe.llm.tables import read_corpus, stored

WORDS_IN_SHINGLE = 5
#: Shingles of a benchmark that are sent to every task; those of a larger one are shuffled.
SENT_SHINGLES = 10_000_000


def shingle_hashes(text: Column, size: int = WORDS_IN_SHINGLE) -> Column:
    """Distinct 64-bit hashes of the runs of ``size`` words of a text."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    # the words go through a one-element array, so that they are split once and not for every run
    runs = F.transform(
        F.array(words),
        lambda w: F.when(
            F.size(w) >= size,
            F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size)))),
        ),
    )
    return F.array_distinct(runs[0])


def _items(benchmark: DataFrame, share: float) -> DataFrame:
    """One row for each shingle of each distinct item; ``sketch`` marks the item's least hashes."""
    hashes = F.array_sort(shingle_hashes(F.col("text")))
    items = benchmark.select("item_id", "text").distinct().select("item_id", F.xxhash64("item_id", "text").alias("item"), hashes.alias("hashes"))
    items = items.filter(F.size("hashes") > 0).withColumn("n_shingles", F.size("hashes"))
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    sketch = F.least(F.floor((1 - share) * largest + 1e-9) + 1, F.col("n_shingles"))
    return items.select("item_id", "item", "n_shingles", sketch.alias("k"), F.posexplode("hashes").alias("at", "shingle")).select(
        "item_id", "item", "n_shingles", "shingle", (F.col("at") < F.col("k")).alias("sketch")
    )


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, ``_row`` and ``_chars``. Only equal rows share theirs."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text")).withColumn("_chars", F.coalesce(F.length("text"), F.lit(0)))


def _leaks(texts: DataFrame, benchmark: DataFrame, share: float) -> DataFrame:
    """Leaks with the keys of their rows; ``texts`` is from ``_rows``."""
    key = ["_row", "_chars"]
    items = stored(_items(benchmark, share), "benchmark-items")
    known = items.select("shingle").distinct()
    if items.count() <= SENT_SHINGLES:
        known = F.broadcast(known)
    own = texts.select(*key, "doc_id", F.explode(shingle_hashes(F.col("text"))).alias("shingle"))
    own = stored(own.join(known, "shingle", "left_semi"), "benchmark-shingles-of-texts")
    sketches = items.filter("sketch").select("item", "shingle")
    candidates = own.join(sketches, "shingle").groupBy(*key).agg(F.collect_set("item").alias("items"))
    shared = own.join(candidates, key).join(items, "shingle").filter(F.array_contains("items", F.col("item")))
    counts = shared.groupBy(*key, "doc_id", "item").agg(
        F.first("item_id").alias("item_id"), F.first("n_shingles").alias("n_shingles"), F.count_distinct("shingle").alias("n_shared")
    )
    return counts.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).filter(F.col("containment") >= share - 1e-12)


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``share``.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (of the item), ``n_shared`` and
    ``containment``. Each row of ``docs`` is a document, also those that share a ``doc_id`` or have
    none; equal rows count once, in ``benchmark`` too.
    """
    found = _leaks(_rows(docs.select("doc_id", "text")), benchmark, share)
    return found.select("doc_id", "item_id", "n_shingles", "n_shared", "containment")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """The rows that hold no benchmark item."""
    leaks = _leaks(_rows(docs.select("doc_id", "text")), benchmark, share).select("_row", "_chars").distinct()
    return _rows(docs).join(stored(leaks, "leaks"), ["_row", "_chars"], "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
