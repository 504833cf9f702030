"""Corpus queries that run each operator with production settings on a full input table.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.llm import url_filter, warc
from revloom.llm.extraction import extract_main_text
from revloom.llm.fertility import evaluate_quality
from revloom.llm.language import LanguageModel, fit_language_model, identify_language
from revloom.llm.mixing import Mixture, plan_mixture
from revloom.llm.near_duplicates import find_near_duplicate_groups
from revloom.llm.neighbours import build_index
from revloom.llm.packing import pack_documents
from revloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from revloom.llm.training import in_fold
from revloom.llm.words import get_vocabulary_path
from revloom.sources.storage import pin, create_scratch_folder

# (host, path, action) tuples.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Patterns that flag a URL as spam. Site rules take precedence.
SPAM_PATTERNS = (
    "^casino^",
    "^payday^*loan",
    "^pills^",
    "^porn^",
    "^spam^",
    "^viagra^",
    "^xxx^",
)

# (number of folds, held-out fold) for each classifier.
TOXICITY_HOLD_OUT = (5, 0)
LANGUAGE_HOLD_OUT = (4, 2)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
QUERY_ID_MODULUS = 50


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled rows of ``docs``, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, sf_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~in_fold(*TOXICITY_HOLD_OUT)))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on ``docs``, excluding the held-out fold."""
    return fit_language_model(docs.filter(~in_fold(*LANGUAGE_HOLD_OUT)))


def build_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture with source weights cycling 5, 2, 1, using each document at most twice."""
    return plan_mixture(docs, SOURCE_WEIGHTS, [MIX_BUDGET], max_repeats=2)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences, including each piece's CRC-32 and token ids."""
    pieces = pack_documents(
        docs, get_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the deciding site ``rule`` or spam ``pattern``."""
    site_rules = url_filter.create_rules_table(
        spark, SITE_RULES, ["host", "path", "action"]
    )
    spam_rows = [(pattern, "block") for pattern in SPAM_PATTERNS]
    pattern_rules = url_filter.create_rules_table(
        spark, spam_rows, ["pattern", "action"]
    )
    rules = url_filter.compile_site_rules(site_rules).unionByName(
        url_filter.compile_pattern_rules(pattern_rules)
    )
    return url_filter.filter_urls(read_table(spark, sf_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("kind") == "pattern", F.col("rule")).alias("pattern"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return pack_with_checksums(
        read_table(spark, sf_dir, "documents"), tokenizer_dir
    ).drop("ids")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences."""
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, sf_dir)).select(
        "doc_id",
        in_fold(*TOXICITY_HOLD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("offending.sentence", "\n").alias("offending_sentences"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the most likely language of each document."""
    docs = read_table(spark, sf_dir, "documents")
    return identify_language(docs, train_language_model(docs)).select(
        "doc_id", in_fold(*LANGUAGE_HOLD_OUT).alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``output_dir`` and summarise the records read back."""
    pages = read_table(spark, sf_dir, "pages")
    records = warc.read_archives(
        warc.write_archives(pages, output_dir or create_scratch_folder(spark, "warc"))
    )
    summary_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    summaries = pin(
        records.withColumns(summary_columns).drop("archive", "url", "payload")
    )
    resolved = warc.resolve_revisits(summaries, list(summary_columns))
    return resolved.select("page_id", *summary_columns, "record_type", "refers_to")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return build_index(vectors, k=5).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def quality_verdicts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's counts, token metrics and quality filter verdict."""
    return evaluate_quality(
        read_table(spark, sf_dir, "documents"),
        get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir),
        get_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mixture 1.5 times the corpus size."""
    return build_mixture(read_table(spark, sf_dir, "documents")).decisions(MIX_BUDGET)
