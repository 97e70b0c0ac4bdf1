"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of letter trigrams (three bytes of its small letters in UTF-8, all
else being white space), hashed to ``DIMENSIONS`` and normalised. Each language's training
texts are clustered by cosine, and a text gets the language of its nearest centroid.

A text is rejected if it is much less similar to that centroid than the training texts of the
language are. The fewer different trigrams a text has, the less similar it can be, so the limit
is learned from pieces of the training texts as well, for each size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regframe.llm.blocks import text_blocks
from regframe.llm.tables import bounded_sample, held_out, read_corpus, stored
from regframe.session import ship_package

DIMENSIONS = 4096
UNDETERMINED = "und"

_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigram_vectors(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and dampened trigram counts of some texts at a time."""
    spaced = pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("").cast(pa.string())), " ", "")
    for block in text_blocks(spaced, rows=256):
        data = _LETTERS[block.data]
        a, b, c = data[:-2], data[1:-1], data[2:]
        slots = ((a << 16 | b << 8 | c) * np.uint32(2654435761)) >> np.uint32(20)
        text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[1:-1]
        some = b != 32  # each text begins and ends with a space, so none of these reaches into another
        counts = np.bincount(text[some] * DIMENSIONS + slots[some], minlength=len(block) * DIMENSIONS)
        yield block.first, np.log1p(counts.reshape(len(block), DIMENSIONS)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors by spherical k-means, begun at vectors far from each other."""
    centres = rows[:1]
    while len(centres) < min(clusters, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)]))
    return centres


class CentroidModel:
    """Weights of the trigrams, and the centroids with their languages."""

    #: Least similarity by language and by size of text; none is rejected until they are learned.
    limits: dict[str, np.ndarray] | None = None

    def __init__(self, counts: np.ndarray, languages: list[str], clusters: int) -> None:
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        rows, names = _unit(counts * self.weights), np.array(languages)
        own = {name: cluster(rows[names == name], clusters) for name in sorted(set(languages))}
        self.centres = np.concatenate(list(own.values()))
        self.names = [name for name, centres in own.items() for _ in centres]

    def nearest(self, counts: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and cosine similarity of the nearest centroid."""
        near = _unit(counts * self.weights) @ self.centres.T
        best = near.argmax(axis=1)
        return [self.names[k] for k in best], np.clip(near[np.arange(len(best)), best], 0, 1).astype(np.float64)

    def too_far(self, counts: np.ndarray, names: list[str], near: np.ndarray) -> np.ndarray:
        """Whether each text is less similar to its nearest centroid than the language's limit."""
        limits = self.limits or {}
        return near < [limits[name][size] if name in limits else 0 for name, size in zip(names, sizes(counts), strict=True)]


def sizes(counts: np.ndarray) -> np.ndarray:
    """Number of different trigrams of each text, as a power of two rounded down."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(np.int32)


def learn_limits(model: CentroidModel, texts: DataFrame) -> dict[str, np.ndarray]:
    """Half the similarity that 99 % of the training ``texts`` and their beginnings reach, by
    language and size. A size that no text of the language has takes the limit of the one below."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in [*(2**k for k in range(2, 11)), None]:
                for _, counts in trigram_vectors(pc.utf8_slice_codeunits(batch.column(0), 0, length)):
                    names, near = shared.value.nearest(counts)
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(sizes(counts)), pa.array(near)], ["lang", "size", "near"])

    found = texts.select("text").mapInArrow(run, "lang string, size int, near double").groupBy("lang", "size")
    limits = {name: np.full(DIMENSIONS.bit_length(), np.nan) for name in model.names}
    for row in found.agg(F.percentile("near", F.lit(0.01)).alias("least")).collect():  # a few rows a language
        limits[row.lang][row.size] = row.least / 2
    for own in limits.values():
        for size in range(len(own)):
            if np.isnan(own[size]):
                own[size] = own[size - 1] if size else 0
    return limits


def fit_languages(docs: DataFrame, per_language: int = 500, clusters: int = 4) -> CentroidModel | None:
    """A model of at most ``per_language`` whole texts of each language that ``lang`` names.

    Only documents that aren't held out count. None if there is none.
    """
    ship_package(docs.sparkSession)
    chosen = stored(bounded_sample(docs.filter(F.col("lang").isNotNull() & ~held_out()), "lang", per_language), "language-sample")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in trigram_vectors(batch.column(1)):
                rows = pa.array([r.tobytes() for r in counts.astype(np.float16)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), rows], ["lang", "counts"])

    texts = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("lang", "text"), "language-texts")
    sample = texts.mapInArrow(run, "lang string, counts binary").collect()
    if not sample:
        return None
    rows = sorted((r.lang, bytes(r.counts)) for r in sample)
    counts = np.frombuffer(b"".join(c for _, c in rows), dtype=np.float16).reshape(-1, DIMENSIONS).astype(np.float32)
    model = CentroidModel(counts, [name for name, _ in rows], clusters)
    model.limits = learn_limits(model, texts)
    return model


def identify_languages(docs: DataFrame, model: CentroidModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine similarity of the nearest centroid, 0 to 1) and
    ``rejected`` of each whole text.

    A null text, one without any letter, or any text without a model is ``und`` with score 0
    and rejected. Any other gets the nearest language, and is rejected if its similarity is below
    the model's limit for that language and size of text.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = pc.match_substring_regex(batch.column(1).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            for first, counts in trigram_vectors(batch.column(1)):
                some = letters[first : first + len(counts)] & (shared.value is not None)
                names, near = shared.value.nearest(counts) if shared.value else ([UNDETERMINED] * len(counts), np.zeros(len(counts)))
                far = shared.value.too_far(counts, names, near) if shared.value else ~some
                names = [name if x else UNDETERMINED for name, x in zip(names, some, strict=True)]
                columns = [batch.column(0).slice(first, len(counts)), pa.array(names), pa.array(np.where(some, near, 0.0)), pa.array(~some | far)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double, rejected boolean")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language is found, by a model fitted on ``docs`` themselves."""
    rejected = stored(identify_languages(docs, fit_languages(docs)).filter("rejected").select("doc_id"), "unidentified")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = read_corpus(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
