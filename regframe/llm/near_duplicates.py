"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes the set of its word shingles, and that a MinHash signature. Texts with
   equal sets are one class from here on, so copies cost nothing further.
2. Bands of the signature put similar classes into common buckets. The number of bands follows
   from the wanted similarity, so that a pair at the limit is missed less than once in ten
   million.
3. Of ``KEPT`` minima only the low ``BITS`` bits are kept beyond that. Counting equal ones in the
   packed signatures and correcting for chance collisions estimates a pair's similarity, and
   pairs that lie five standard errors below the limit go.
4. Every other pair is confirmed on the full sets.

A bucket may hold thousands of classes, so its pairs are never listed. First each class is
compared with the likeliest of its buckets' centres, one random class a bucket. This joins
large groups. Then only pairs that are still in different components are compared.

Groups of copies that are changed slightly too much for a link keep many such pairs. So each class
of a crowded bucket is described once by how its set differs from that of a reference class, which
the whole group shares. Two descriptions give the exact similarity of the full sets, so these
pairs need neither their texts nor an estimate.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe.llm.blocks import LOWER, Block, mix, shingles, text_blocks, word_hashes, words
from regframe.llm.components import connected_components
from regframe.llm.tables import read_corpus, stored
from regframe.session import ship_package

ROWS_IN_BAND = 4
MISS = 1e-7
BITS = 2
#: Minima whose low bits are kept. The estimate's error falls with the root of this number.
KEPT = 1024
#: Classes in a bucket from which on they are described by their differences from a reference.
CROWDED = 50
#: Numbers in the longest description. Classes that need more are compared by their texts.
LONGEST = 1000


def text_shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and hashes of the shingle sets of a block's texts, ASCII capitals as small letters."""
    start, end, text = words(block)
    return shingles(word_hashes(LOWER[block.data], start, end), text, size, len(block))


def bands_for(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - similarity**ROWS_IN_BAND))


def minima(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions given by ``factors`` over a set."""
    values = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(values), 256):
        np.minimum(least, (values[at : at + 256, None] * factors).min(axis=0), out=least)
    return least.astype(np.uint64)


def pack(least: np.ndarray) -> np.ndarray:
    """The low bits (after mixing) of each minimum, packed into 64-bit numbers."""
    low = mix(least) & np.uint64((1 << BITS) - 1)
    each = 64 // BITS
    low = np.pad(low, (0, -len(low) % each)).reshape(-1, each)
    return (low << (np.arange(each, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)


def similarity_estimate(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures, corrected for chance collisions."""
    ones = F.lit(int("01" * 32, 2)).cast("long")

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(ones))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda s, n: s + n)
    chance = 2.0**-BITS
    return ((1 - unequal / KEPT) - chance) / (1 - chance)


def sketches(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Per document the number of its shingles, a digest of the set, its bands and packed signature."""
    bands = bands_for(similarity)
    in_bands = bands * ROWS_IN_BAND
    random = np.random.default_rng(3)
    factors = random.integers(0, 2**31, max(KEPT, in_bands), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    spread = random.integers(0, 2**63, ROWS_IN_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                bounds, values = text_shingles(block, size)
                digests, keys, packed = [], [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    if a == b:
                        digests.append(None)
                        keys.append(None)
                        packed.append(None)
                        continue
                    least = minima(values[a:b], factors)
                    digests.append(hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest())
                    keys.append(mix((mix(least[:in_bands]).reshape(bands, -1) * spread).sum(axis=1, dtype=np.uint64) + number).view(np.int64))
                    packed.append(pack(least[:KEPT]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        pa.array(np.diff(bounds)),
                        pa.array(digests, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array(packed, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands", "packed"],
                )

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, packed array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of documents with both texts."""
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")


def paired_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    """Slices of a batch of ``with_texts``, each with the shingle sets of its first and second texts."""
    for at in range(0, batch.num_rows, 200):
        part = batch.slice(at, 200)
        sets = []
        for column in (2, 3):
            own = []
            for block in text_blocks(part.column(column)):
                bounds, values = text_shingles(block, size)
                own += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            sets.append(own)
        yield part, *sets


def confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of documents whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, second in paired_sets(batch, size):
                same = []
                for x, y in zip(first, second, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    same.append(100 * both >= percent * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(same, pa.bool_()))

    return with_texts(pairs, docs).mapInArrow(run, "a bigint, b bigint")


def references(shared: DataFrame) -> DataFrame:
    """For each class of a crowded bucket a reference class (a, b), the same for most of its group.

    It is the centre of the largest bucket that the classes in any of its own buckets are in.
    """
    places = shared.select("band", "doc_id", F.struct("n", "centre_id").alias("top"))
    places = places.join(shared.filter(F.col("n") >= CROWDED).select("doc_id").distinct(), "doc_id", "left_semi")
    of_class = places.groupBy("doc_id").agg(F.max("top").alias("top"))
    of_bucket = places.select("band", "doc_id").join(of_class, "doc_id").groupBy("band").agg(F.max("top").alias("top"))
    found = places.select("band", "doc_id").join(of_bucket, "band").groupBy("doc_id").agg(F.max("top").alias("top"))
    return found.select(F.col("doc_id").alias("a"), F.col("top.centre_id").alias("b"))


def describe(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each document a, told by that of its reference b: ``held`` has a bit
    for each shingle of b, set if a has it too, and ``added`` lists the others of a."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, second in paired_sets(batch, size):
                held, added = [], []
                for x, y in zip(first, second, strict=True):
                    bits = np.packbits(np.isin(y, x, assume_unique=True))
                    held.append(np.pad(bits, (0, -len(bits) % 8)).view(np.int64))
                    added.append(np.setdiff1d(x, y, assume_unique=True).view(np.int64))
                short = [len(h) + len(a) <= LONGEST for h, a in zip(held, added, strict=True)]
                numbers = pa.list_(pa.int64())
                columns = [part.column(0), part.column(1), pa.array([len(x) for x in first], pa.int64()), pa.array(held, numbers), pa.array(added, numbers)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "reference", "size", "held", "added"]).filter(pa.array(short, pa.bool_()))

    return with_texts(pairs, docs).mapInArrow(run, "doc_id bigint, reference bigint, size bigint, held array<bigint>, added array<bigint>")


def links_to_hubs(described: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of described classes with the one nearest to their reference.

    That is the least changed copy of its group, so most classes with any link are linked with it.
    """
    own = F.struct(*(F.col(c).alias(f"{c}_a") for c in described.columns if c != "reference"))
    nearest = F.struct(F.col("size") - 2 * F.size("added"), "doc_id")
    hubs = described.filter("doc_id <> reference").groupBy("reference").agg(F.max_by(own, nearest).alias("hub")).select("reference", "hub.*")
    linked = described.join(hubs, "reference").filter((F.col("doc_id") != F.col("doc_id_a")) & linked_by_description(percent))
    return linked.select(F.col("doc_id").alias("a"), F.col("doc_id_a").alias("b"))


def linked_by_description(percent: int) -> Column:
    """Whether two sets with the same reference, the second in columns ending in ``_a``, are similar enough."""
    sizes = F.col("size") + F.col("size_a")
    new, new_a = F.size("added"), F.size("added_a")
    most = F.least(F.col("size") - new, F.col("size_a") - new_a) + F.least(new, new_a)
    held = F.aggregate(F.zip_with("held", "held_a", lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0), lambda s, n: s + n)
    both = held + F.size(F.array_intersect("added", "added_a"))
    return ((100 + percent) * most >= percent * sizes) & ((100 + percent) * both >= percent * sizes)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` of their sets of
    ``size``-word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` that links lead to)
    and ``kept`` (whether that is the document itself). Words are parted by ASCII white space,
    with A-Z as small letters. A text with fewer words than ``size`` has its whole sequence as
    its one shingle; a null text or one without words has none and is linked with nothing.
    """
    ship_package(docs.sparkSession)
    similarity = percent / 100
    all_sketches = stored(sketches(docs, size, similarity), "sketches")
    with_set = all_sketches.filter(F.col("digest").isNotNull())
    classes = with_set.groupBy("digest").agg(F.min_by(F.struct("doc_id", "bands", "packed"), "doc_id").alias("own")).select("digest", "own.*")
    classes = stored(classes, "shingle-classes")

    members = classes.select("doc_id", F.explode("bands").alias("band"))
    signatures = classes.select("doc_id", "bands", "packed")
    centres = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min_by("doc_id", F.xxhash64("band", "doc_id")).alias("centre_id"))
    centres = centres.filter("n > 1").join(signatures.select(F.col("doc_id").alias("centre_id"), F.col("packed").alias("centre")), "centre_id")
    near = similarity_estimate(F.col("packed"), F.col("centre")).alias("near")
    shared = members.join(centres, "band").join(signatures, "doc_id").select("band", "n", "doc_id", "bands", "packed", "centre_id", near)
    shared = stored(shared, "shared-buckets")

    chance = 2.0**-BITS
    match = similarity + (1 - similarity) * chance
    least = similarity - 5 * math.sqrt(match * (1 - match) / KEPT) / (1 - chance)
    first = shared.filter((F.col("doc_id") != F.col("centre_id")) & (F.col("near") >= least)).groupBy(F.col("doc_id").alias("a"))
    first = stored(first.agg(F.max_by("centre_id", F.struct("near", "centre_id")).alias("b")), "first-pairs")
    described = stored(describe(references(shared), docs, size), "descriptions")
    found = connected_components(confirm(first, docs, size, percent).unionByName(links_to_hubs(described, percent)))

    component = found.select(F.col("node").alias("doc_id"), "component")
    labelled = shared.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = labelled.groupBy("band", "component").count().groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    labelled = labelled.join(described, "doc_id", "left")
    apart = labelled.join(main, "band").filter(F.col("component") != F.col("main"))
    compared = ("doc_id", "bands", "packed", "component", *described.columns[1:])
    apart = apart.select("band", *(F.col(c).alias(f"{c}_a") for c in compared))
    certain = F.coalesce(F.col("reference") == F.col("reference_a"), F.lit(False))
    likely = similarity_estimate(F.col("packed"), F.col("packed_a")) >= least
    # A pair counts in the first band that both have, so it is made once however many they share.
    rest = apart.join(labelled.select("band", *compared), "band").filter(
        (F.col("component") != F.col("component_a"))
        & F.when(certain, linked_by_description(percent)).otherwise(likely)
        & (F.get(F.array_intersect("bands", "bands_a"), F.lit(0)) == F.col("band"))
    )
    rest = rest.select(F.least("doc_id_a", "doc_id").alias("a"), F.greatest("doc_id_a", "doc_id").alias("b"), certain.alias("certain"))
    rest = stored(rest.distinct(), "other-pairs")
    links = confirm(rest.filter("NOT certain").select("a", "b"), docs, size, percent).unionByName(rest.filter("certain").select("a", "b"))
    links = links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
    found = connected_components(links)

    of_class = classes.select("digest", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    of_class = of_class.select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    linked = with_set.select("doc_id", "n_shingles", "digest").join(of_class, "digest").select("doc_id", "n_shingles", "component_id")
    alone = all_sketches.filter(F.col("digest").isNull()).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, that with the least ``doc_id``.

    Of rows with the same ``doc_id`` one counts and the others go. Rows without a ``doc_id`` are
    compared with nothing and all stay.
    """
    repeated = stored(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    one_each = stored(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]), "one-row-each")
    docs = docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(one_each)
    gone = near_duplicates(docs.filter("doc_id IS NOT NULL"), size, percent).filter("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % the same."""
    return near_duplicates(read_corpus(spark, folder, "documents"), size=3, percent=85)
