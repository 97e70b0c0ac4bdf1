"""Cross-entropy difference of a target and a background language model.

Both are models of words and pairs of words over one vocabulary, all words of the corpus. They
are matched: the background counts are scaled to the size of the target's, so that smoothing
weighs alike in both. Every document of the corpus counts. A document's score is its mean loss
a word under the target model less that under the background model, so the lowest scores are
the most like the target. A document of the target is compared with the others there, or it
would be like the target by holding its own words.

The counts are a table that grows with the corpus and never comes together in one place:

1. Documents are read into units of about ``UNIT`` words, which hold numbers for words.
2. Each unit sends its different n-grams, with their counts, to the buckets of their hashes.
3. Each bucket adds them up and sends every unit the totals of its n-grams, in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe.llm.blocks import LOWER, mix, text_blocks, word_hashes, words
from regframe.llm.tables import read_corpus, stored
from regframe.session import ship_package

UNIT = 1_000_000
#: A task writes and reads this many units at once, each of up to 12 MB.
UNITS_IN_FILE = 2
#: A bucket adds up the n-grams of about this many words at once.
WORDS_IN_BUCKET = 1_000_000
LEAST_BUCKETS = 64
#: Target documents whose ids are sent to every task at most, 40 MB; more are joined by a shuffle.
SENT_IDS = 5_000_000

#: Words are runs of ASCII letters, digits and any bytes beyond ASCII.
PARTING = np.ones(256, dtype=bool)
PARTING[48:58] = PARTING[65:91] = PARTING[97:123] = PARTING[128:] = False


def _lists(values: np.ndarray, sizes: np.ndarray | list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def read_units(docs: DataFrame) -> DataFrame:
    """Units of documents (``doc_id``, ``text``, ``own``): each one's number of words, and all words as
    places in ``vocabulary``, their different hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, own, sizes, hashes = [], [], [], []

        def unit() -> pa.RecordBatch:
            vocabulary, place = np.unique(np.concatenate(hashes), return_inverse=True)
            columns = [pa.concat_arrays(ids), pa.concat_arrays(own), np.concatenate(sizes), place.astype(np.int32), vocabulary.view(np.int64)]
            return pa.RecordBatch.from_arrays([_lists(c, [len(c)]) for c in columns], ["ids", "own", "sizes", "words", "vocabulary"])

        for batch in batches:
            for block in text_blocks(batch.column(1)):
                start, end, text = words(block, PARTING)
                ids.append(batch.column(0).slice(block.first, len(block)))
                own.append(batch.column(2).slice(block.first, len(block)))
                sizes.append(np.bincount(text, minlength=len(block)).astype(np.int32))
                hashes.append(word_hashes(LOWER[block.data], start, end))
                if sum(map(len, hashes)) >= UNIT:
                    yield unit()
                    ids, own, sizes, hashes = [], [], [], []
                    pa.default_memory_pool().release_unused()
        if ids:
            yield unit()

    schema = "ids array<bigint>, own array<boolean>, sizes array<int>, words array<int>, vocabulary array<bigint>"
    return stored(docs.mapInArrow(run, schema).withColumn("unit", F.monotonically_increasing_id()), "word-units", UNITS_IN_FILE)


def unit_ngrams(sizes: np.ndarray, place: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A unit's different n-grams as hashes, words first; the text of each word; the places of the
    words that follow another in their text; and the n-gram that each of these ends."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    later = np.flatnonzero(text[1:] == text[:-1]) + 1
    pairs, which = np.unique(place[later - 1].astype(np.int64) * len(vocabulary) + place[later], return_inverse=True)
    own = vocabulary.view(np.uint64)
    first, second = np.divmod(pairs, max(1, len(vocabulary)))
    hashes = mix(own[first] * np.uint64(0x9E3779B97F4A7C15) + mix(own[second]))
    return np.concatenate([own, hashes]), text, later, which + len(own)


def _bucket_order(ngrams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of n-grams by bucket, and how many each bucket has."""
    bucket = (mix(ngrams) % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)


def _short_hashes(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper 40 bits of the hashes, which tell the few million n-grams of a bucket apart, as 32 and 8."""
    upper = mix(ngrams) >> np.uint64(24)
    return upper.astype(np.uint32).view(np.int32), (upper >> np.uint64(32)).astype(np.uint8).view(np.int8)


def _unit_arrays(table: pa.Table | pa.RecordBatch, row: int) -> list[np.ndarray]:
    return [table.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("own", "sizes", "words", "vocabulary")]


def count_ngrams(units: DataFrame, buckets: int) -> DataFrame:
    """For each ``unit`` and ``bucket``, how often each of the unit's n-grams there occurs in the
    ``target`` and in all documents (``background``). ``new_words`` adds up to the size of the vocabulary."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pa.default_memory_pool().release_unused()
                own, sizes, place, vocabulary = _unit_arrays(batch, row)
                ngrams, text, later, pair = unit_ngrams(sizes, place, vocabulary)
                order, lengths = _bucket_order(ngrams, buckets)
                wanted = own[text].astype(bool)
                target = np.bincount(np.append(place[wanted], pair[wanted[later]]), minlength=len(ngrams))
                background = np.bincount(np.append(place, pair), minlength=len(ngrams))
                single = np.add.reduceat(np.append(order < len(vocabulary), False), np.cumsum(lengths) - lengths, dtype=np.int32)
                columns = [_lists(c[order], lengths) for c in (*_short_hashes(ngrams), target.astype(np.int32), background.astype(np.int32))]
                columns = [pa.array(np.full(buckets, batch.column("unit")[row].as_py())), pa.array(np.arange(buckets, dtype=np.int32)), pa.array(np.where(lengths > 0, single, 0).astype(np.int32)), *columns]
                yield pa.RecordBatch.from_arrays(columns, ["unit", "bucket", "single", "low", "high", "target", "background"]).filter(pa.array(lengths > 0))

    def add(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the last bucket has left
        table = table.combine_chunks()
        lists = [table[c].combine_chunks() for c in ("low", "high", "target", "background")]
        lengths = lists[0].value_lengths().to_numpy()
        low, high, target, background = (c.flatten().to_numpy() for c in lists)
        ngrams = high.astype(np.int64) << 32 | low.view(np.uint32)
        different, which = np.unique(ngrams, return_inverse=True)
        inside = np.arange(len(ngrams)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        new = np.zeros(len(lengths), dtype=np.int64)
        new[0] = len(np.unique(which[inside < np.repeat(table["single"].to_numpy(), lengths)]))
        totals = [np.bincount(which, c, len(different)).astype(np.float32)[which] for c in (target, background)]
        return pa.table([table["unit"], table["bucket"], pa.array(new), *(_lists(c, lengths) for c in totals)], ["unit", "bucket", "new_words", "target", "background"])

    sent = units.mapInArrow(send, "unit bigint, bucket int, single int, low array<int>, high array<tinyint>, target array<int>, background array<int>")
    schema = "unit bigint, bucket int, new_words bigint, target array<float>, background array<float>"
    return stored(sent.groupBy("bucket").applyInArrow(add, schema), "ngram-counts")


def score_domain(docs: DataFrame, target: DataFrame, weight: float = 1000.0) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` (their difference)
    of each whole text, the target being the documents that ``target`` lists by ``doc_id``.

    A word's chance after another is that of the pair, smoothed by ``weight`` words drawn by their
    own chance, and that by one more of each word. A text without words has null losses and score 0.
    """
    ship_package(docs.sparkSession)
    wanted = stored(target.select("doc_id").distinct().withColumn("_target", F.lit(True)), "target-ids")
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    units = read_units(docs.select("doc_id", "text").join(wanted, "doc_id", "left").select("doc_id", "text", F.coalesce("_target", F.lit(False)).alias("own")))
    in_target = F.aggregate(F.zip_with("sizes", "own", lambda n, own: F.when(own, n).otherwise(0)), F.lit(0).cast("bigint"), lambda s, n: s + n)
    in_all, in_target = (n or 0 for n in units.agg(F.sum(F.size("words")), F.sum(in_target)).first())
    buckets = max(LEAST_BUCKETS, -(-in_all // WORDS_IN_BUCKET))
    counts = count_ngrams(units, buckets)
    vocabulary_size = counts.agg(F.sum("new_words")).first()[0] or 1
    scale = in_target / max(1, in_all)

    def score(unit: pa.Table, totals: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        own, sizes, place, vocabulary = _unit_arrays(unit.combine_chunks(), 0)
        ngrams, text, later, pair = unit_ngrams(sizes, place, vocabulary)
        order, _ = _bucket_order(ngrams, buckets)
        totals = totals.sort_by("bucket").combine_chunks()
        wanted, means = own[text].astype(bool), []

        def apart(which: np.ndarray, texts: np.ndarray) -> np.ndarray:
            """How often each n-gram occurs in its own text, if that is in the target."""
            out, some = np.zeros(len(which)), own[texts].astype(bool)
            _, same, n = np.unique(texts[some] * len(ngrams) + which[some], return_inverse=True, return_counts=True)
            out[some] = n[same]
            return out

        for name, size in (("target", in_target), ("background", in_all * scale)):
            count = np.zeros(len(ngrams))
            count[order] = pa.concat_arrays(totals[name].chunks).flatten().to_numpy() if len(ngrams) else []
            if name == "target":
                # Totals are 32-bit floats, so one above 16 million may be rounded below a text's own count.
                single, double = (np.maximum(count[n] - apart(n, t), 0) for n, t in ((place, text), (pair, text[later])))
                all_words = size - sizes[text] * wanted
            else:
                single, double, all_words = count[place] * scale, count[pair] * scale, size
            chance = (single + 1) / (all_words + vocabulary_size)
            chance[later] = (double + weight * chance[later]) / (single[later - 1] + weight)
            means.append(np.bincount(text, -np.log(chance), len(sizes)) / np.maximum(sizes, 1))
        both = [pa.array(m, mask=sizes == 0) for m in means]
        columns = [unit["ids"].combine_chunks().flatten(), pa.array(sizes.astype(np.int64)), *both, pa.array(means[0] - means[1])]
        return pa.table(columns, ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    schema = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"
    return units.groupBy("unit").cogroup(counts.drop("new_words").groupBy("unit")).applyInArrow(score, schema)


def likeness_to_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How like the documents labelled as good and harmless every document reads."""
    good = read_corpus(spark, folder, "labels").filter("quality = 1 AND toxic = 0")
    return score_domain(read_corpus(spark, folder, "documents"), good)
