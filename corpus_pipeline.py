"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns
the documents that go on, with the columns of ``docs``; the last returns the
packed pieces.  ``run`` stores the result of each step before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcatalog.llm import language, lines, mixing, near_duplicates, packing
from flightcatalog.llm.tables import stored
from flightcatalog.tables import load


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the text length up to date after texts have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language."""
    return language.in_known_languages(docs)


def single_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of lines that repeat, exactly or nearly."""
    return _measured(lines.without_repeated_lines(docs))


def single_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights, in training order."""
    return _measured(mixing.training_order(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of token ids."""
    return packing.pack_documents(docs, packing.vocabulary_file())


STAGES = [
    ("language", known_languages),
    ("lines", single_lines),
    ("near-duplicates", single_documents),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
