"""Text quality from random-indexing word vectors and a small network.

Every word has a fixed random index vector. A word's context vector is the sum of the index
vectors of its neighbours in the training texts. The vectors of a text's words, and those of
their forms (letter case, punctuation at the end, repetition of the word before), are averaged
over the whole text. A two-layer network makes a probability of the averages, and a
temperature fitted on texts it hasn't learned from calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe.llm.blocks import Block, text_blocks, word_hashes, words
from regframe.llm.tables import bounded_sample, held_out, read_corpus, stored
from regframe.session import ship_package

#: Words share this many slots by their hash; the slots after them are those of word forms.
SLOTS, FORMS = 8192, 64
WIDTH = 48
HIDDEN = 32

_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_MARK = np.ones(256, dtype=bool)
_MARK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def index_vectors() -> np.ndarray:
    """The sparse random vector of every slot: -1 or 1 in about one place of eight."""
    draw = np.random.default_rng(17)
    signs = draw.choice(np.array([-1, 1], dtype=np.float32), (SLOTS + FORMS, WIDTH))
    return signs * (draw.random((SLOTS + FORMS, WIDTH)) < 1 / 8)


def slots(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each word, slot of its form, and its text."""
    start, end, text = words(block)
    hashes = word_hashes(block.data, start, end)
    last, before_last = block.data[end - 1], block.data[np.maximum(end - 2, start)]
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    length = np.minimum(end - start, 15) > 10
    flags = (_UPPER[block.data[start]], _UPPER[last] | _UPPER[before_last], _MARK[last], _MARK[before_last], again, length)
    form = sum(flag.astype(np.int64) << k for k, flag in enumerate(flags))
    return (hashes % np.uint64(SLOTS)).astype(np.int64), SLOTS + form, text


def context_sums(block: Block, index: np.ndarray) -> np.ndarray:
    """Sum of the index vectors next to each word and form."""
    word, form, text = slots(block)
    sums = np.zeros_like(index)
    for own in (word, form):
        near = text[1:] == text[:-1]
        np.add.at(sums, own[1:][near], index[own[:-1][near]])
        np.add.at(sums, own[:-1][near], index[own[1:][near]])
    return sums


def text_vectors(block: Block, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean form vector of each text; zeros for one without words."""
    word, form, text = slots(block)
    out = np.zeros((len(block), 2 * WIDTH), dtype=np.float32)
    edges = np.searchsorted(text, np.arange(len(block) + 1))
    some = np.flatnonzero(np.diff(edges))
    if len(some):
        n = np.diff(edges)[some, None]
        out[some, :WIDTH] = np.add.reduceat(vectors[word], edges[some], axis=0) / n
        out[some, WIDTH:] = np.add.reduceat(vectors[form], edges[some], axis=0) / n
    return out


class QualityNetwork:
    """A network with one hidden layer, fitted by Adam, with calibrated probabilities."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, rounds: int = 600) -> None:
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        rows, draw = (rows - self.mean) / self.scale, np.random.default_rng(23)
        held = np.arange(len(rows)) % 5 == 4
        x, y = rows[~held], labels[~held].astype(np.float32)
        balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6)) / len(y)
        self.parts = [
            draw.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], HIDDEN)).astype(np.float32),
            np.zeros(HIDDEN, np.float32),
            draw.normal(0, HIDDEN**-0.5, HIDDEN).astype(np.float32),
            np.zeros(1, np.float32),
        ]
        first, second = ([np.zeros_like(p) for p in self.parts] for _ in range(2))
        for step in range(1, rounds + 1):
            hidden = np.tanh(x @ self.parts[0] + self.parts[1])
            error = (1 / (1 + np.exp(-(hidden @ self.parts[2] + self.parts[3]))) - y) * balance
            back = error[:, None] * self.parts[2] * (1 - hidden**2)
            slopes = [x.T @ back + 1e-3 * self.parts[0], back.sum(axis=0), hidden.T @ error + 1e-3 * self.parts[2], error.sum(keepdims=True)]
            for part, slope, m, v in zip(self.parts, slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                part -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.temperature = 1.0
        if held.any():
            logits, truth = self.logits(rows[held]), labels[held]
            losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 40)}
            self.temperature = min(losses, key=losses.get)

    def logits(self, scaled: np.ndarray) -> np.ndarray:
        return np.tanh(scaled @ self.parts[0] + self.parts[1]) @ self.parts[2] + self.parts[3]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        logits = self.logits((rows - self.mean) / self.scale).astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> tuple[np.ndarray, QualityNetwork] | None:
    """Word vectors and network from at most ``per_class`` whole labelled texts of either quality.

    Documents that are held out, and those without a label, don't count. None if there is none.
    """
    ship_package(docs.sparkSession)
    chosen = bounded_sample(labels.filter(F.col("quality").isin(0, 1) & ~held_out()), "quality", per_class)
    chosen = stored(chosen, "quality-labels")
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", F.col("quality").cast("int")), "quality-sample")
    index = index_vectors()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(index)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                sums += context_sums(block, index)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    parts = sample.select("text").coalesce(4).mapInArrow(contexts, "sums binary").collect()
    vectors = sum((np.frombuffer(p.sums, dtype=np.float32).reshape(index.shape) for p in parts), np.zeros_like(index))
    vectors = (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1) + index).astype(np.float32)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = [r.tobytes() for r in text_vectors(block, vectors)]
                columns = [batch.column(k).slice(block.first, len(block)) for k in (0, 2)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, pa.binary())], ["doc_id", "quality", "row"])

    rows = sorted(sample.mapInArrow(pooled, "doc_id bigint, quality int, row binary").collect())
    if not rows:
        return None
    matrix = np.frombuffer(b"".join(r["row"] for r in rows), dtype=np.float32).reshape(len(rows), -1)
    return vectors, QualityNetwork(matrix, np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, QualityNetwork] | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability (0 to 1) that the whole text is of quality 1.

    A null text is an empty one, which is scored too. Without a model every score is 0.5.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                score = np.full(len(block), 0.5)
                if shared.value:
                    vectors, network = shared.value
                    score = network.probability(text_vectors(block, vectors))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    docs = read_corpus(spark, folder, "documents")
    found = score_quality(docs, fit_quality(docs, read_corpus(spark, folder, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
