"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names. Empty input produces empty
output, texts are never truncated, and null ids, languages and sources are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revloom.llm import queries
from revloom.llm.language import filter_by_language
from revloom.llm.near_duplicates import drop_near_duplicates
from revloom.llm.toxicity import drop_toxic
from revloom.sources.storage import pin


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, training on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents for which no corpus language has a probability of at least 0.5.

    Null texts and texts without letters are dropped. Duplicate rows are either all kept or all
    dropped.
    """
    return filter_by_language(docs, queries.train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts without words are not clustered. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Texts without words are dropped. Duplicate rows are sampled the same number of times.
    """
    return queries.build_mixture(docs).apply(docs, queries.MIX_BUDGET)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences and return the document chunks with their token ids.

    Duplicate rows are packed independently. A null or empty text yields only the end-of-document id.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs
