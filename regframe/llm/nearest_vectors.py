"""Nearest vectors by inner product, through several shifted space-filling curves.

Vectors get one more component that makes all lengths equal, so that the largest inner product
is the smallest distance. Each curve is a Hilbert ordering of another random projection to a
few dimensions, shifted by a random offset. The ordering is cut into ``windows`` ranges with
about as many vectors each. A query meets all vectors of its own range and the two beside it,
on every curve, and the best of all are ranked by their exact inner products. In a table so
small that these ranges could hold too few, a query meets all vectors.

Neighbourhoods are a share of all vectors and not a fixed number: in vectors that spread evenly
over many dimensions, near ones aren't close on any curve, and narrower windows lose them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regframe.llm.tables import read_corpus, stored
from regframe.session import ship_package

DIMENSIONS, CELL_BITS = 8, 6


def hilbert_keys(cells: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """Place of each cell, a row of coordinates below ``2**bits``, on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrorings of each level
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            mirrored = (x[i] & bit) > 0
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(len(x)):
            keys = keys << 1 | (x[i] >> level & 1)
    return keys


def curve_keys(unit: np.ndarray, curves: int) -> np.ndarray:
    """Key of each unit vector on each curve."""
    draw, keys = np.random.default_rng(29), []
    for _ in range(curves):
        axes, _ = np.linalg.qr(draw.normal(size=(unit.shape[1], min(DIMENSIONS, unit.shape[1]))))
        place = np.clip((unit @ axes) * math.sqrt(unit.shape[1]) / 7 + 0.5, 0, 1)
        keys.append(hilbert_keys((place + draw.random(axes.shape[1])) / 2 * (2**CELL_BITS - 1)))
    return np.stack(keys, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best(query: np.ndarray, near: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the ``count`` nearest; ``near`` are scores that may be off in the last bits."""
    least = np.partition(near, -count - 1)[-count - 1] if len(near) > count else -np.inf
    some = np.flatnonzero((near >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else True) & (ids != own))
    exact = (vectors[some] * query).sum(axis=1)
    order = np.lexsort((ids[some], -exact))[:count]
    return ids[some][order], exact[order]


def nearest_vectors(
    vectors: DataFrame, queries: str, count: int = 20, curves: int = 16, windows: int = 20, block: int = 2048
) -> DataFrame:
    """For each row that the condition ``queries`` selects, the ``count`` other rows with the largest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1, equal
    scores by ``vec_id``), ``vec_id`` and ``score``. Vectors that are null or zero, hold a null or
    non-finite component, have no ``vec_id``, or differ in length from the most common one take no part.
    """
    ship_package(vectors.sparkSession)
    whole = F.col("embedding").cast("array<double>")
    bad = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", whole.alias("embedding"), F.expr(queries).alias("is_query")).filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    lengths = rows.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest"))
    common = lengths.orderBy(F.desc("n"), "width").first()
    width, n, longest = common or (1, 1, 1.0)
    rows = rows.filter(F.size("embedding") == width)
    if n < 2 * windows * (count + 1):
        curves = windows = 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            norms = np.linalg.norm(x, axis=1, keepdims=True)
            as_item = np.hstack([x, np.sqrt(np.maximum(longest**2 - norms**2, 0))]) / longest
            as_query = np.hstack([x / norms, np.zeros_like(norms)])
            keys = [pa.array(list(curve_keys(v, curves)), pa.list_(pa.int64())) for v in (as_item, as_query)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *keys], ["vec_id", "embedding", "is_query", "keys", "query_keys"])

    schema = "vec_id bigint, embedding array<double>, is_query boolean, keys array<bigint>, query_keys array<bigint>"
    placed = stored(rows.mapInArrow(place, schema), "curve-keys")
    cuts = placed.select(*(F.col("keys")[c].alias(f"c{c}") for c in range(curves)))
    cuts = cuts.approxQuantile(cuts.columns, [k / windows for k in range(1, windows)], 0.1 / windows) if windows > 1 else [[]]
    cuts = [sorted(set(own)) for own in cuts]  # a key that many vectors share may be several quantiles

    def window(keys: str):
        """Number of the curve and of the range that holds the key on it."""
        each = [F.struct(F.lit(c).alias("curve"), sum(((F.col(keys)[c] >= cut).cast("int") for cut in own), F.lit(0)).alias("window")) for c, own in enumerate(cuts)]
        return F.explode(F.array(*each))

    blocks = max(1, math.ceil(n / windows / block))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    items = placed.select("vec_id", "embedding", part.alias("part"), window("keys").alias("w")).groupBy("w", "part")
    items = items.agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("embedding")).alias("vectors"))
    asked = placed.filter("is_query").select("vec_id", "embedding", part.alias("query_part"), window("query_keys").alias("w"))
    beside = F.explode(F.array(*(F.struct(F.col("w.curve").alias("curve"), (F.col("w.window") + k).alias("window")) for k in (-1, 0, 1))))
    asked = asked.select("vec_id", "embedding", "query_part", beside.alias("w")).groupBy("w", "query_part")
    asked = asked.agg(F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("embedding")).alias("query_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, flat, query_ids, query_flat = (c[k].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                x, q = flat.reshape(-1, width), query_flat.reshape(-1, width)
                found = [best(v, near, ids, x, own, count) for v, near, own in zip(q, q @ x.T, query_ids, strict=True)]
                sizes = [len(f[0]) for f in found]
                columns = [np.repeat(query_ids, sizes), *(np.concatenate(c) for c in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    pairs = items.join(asked, "w").select("ids", "vectors", "query_ids", "query_vectors")
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings to each whose number is divisible by 20."""
    return nearest_vectors(read_corpus(spark, folder, "embeddings"), "vec_id % 20 = 0")
