"""A corpus made ready for training: documents in a known language, without boilerplate lines,
near duplicates and benchmark items, as token ids.

``run`` applies the stages to the table ``documents`` of a folder. Each stage's result is
written to the shared work folder and read back as the next one's documents, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from regframe.llm.boilerplate import drop_boilerplate
from regframe.llm.bpe import encode_documents
from regframe.llm.decontaminate import drop_leaks
from regframe.llm.language import drop_unidentified
from regframe.llm.near_duplicates import drop_near_duplicates
from regframe.llm.tables import read_corpus, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is found; null texts and those without letters go."""
    return drop_unidentified(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats; ``n_chars`` is counted anew."""
    cleaned = drop_boilerplate(docs).selectExpr("*", "length(text) AS _chars")
    columns = [f"CAST(_chars AS bigint) AS {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns]
    return cleaned.selectExpr(*columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return drop_leaks(docs, read_corpus(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("tokenization", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document that the stages keep."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
