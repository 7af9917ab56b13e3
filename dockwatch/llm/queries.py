"""Corpus jobs, each applying one operator with its production settings to a dataset table."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm import (
    decontamination,
    embeddings,
    language_model,
    minhash,
    mixing,
    quality,
    site_templates,
    substrings,
    token_store,
    toxicity,
)
from dockwatch.llm.tables import read_table
from dockwatch.storage.scratch import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
REPEATED_WORDS = 35
NEAR_DUPLICATE_PERCENT = 85
NEAR_DUPLICATE_COSINE = 0.95
LANGUAGE_MODEL_FOLDS = 7
CLASSIFIER_FOLDS = 4
HELD_OUT_FOLD = 2
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7


def held_out(num_folds: int) -> Column:
    """Flag rows whose ``doc_id`` hashes to the held-out fold. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the classifier labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~held_out(CLASSIFIER_FOLDS))


def source_weights(sources: list[mixing.Source]) -> dict[mixing.Source, int]:
    """Assign the production weights to the sorted sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def store_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a token store (to scratch storage by default) and read it back to build its index."""
    spark = docs.sparkSession
    path = f"{output_dir or scratch_folder(spark, 'tokens').path}/token_store"
    token_store.write_tokens(docs, path, token_store.resolve_tokenizer_path(TOKENIZER))
    return token_store.compute_token_checksums(token_store.read_tokens(spark, path))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), held_out(CLASSIFIER_FOLDS), F.col("score"), predicted]


def token_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize and store all documents, returning the location, length and checksum of each."""
    return store_tokens(read_table(spark, data_dir, "documents"), output)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words and return a SHA-256 of the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    return substrings.remove_repeats(docs, REPEATED_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with language models trained on six of the corpus's seven folds."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_documents(docs, ~held_out(LANGUAGE_MODEL_FOLDS))
    return scores.select("doc_id", held_out(LANGUAGE_MODEL_FOLDS), *scores.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words used from each document."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), source_weights
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    config = toxicity.ToxicityConfig(threshold=TOXICITY_THRESHOLD)
    scores = toxicity.score_toxicity(
        docs, load_training_labels(spark, data_dir), config
    )
    return scores.select(
        *_prediction_columns(TOXICITY_THRESHOLD), "threshold", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, load_training_labels(spark, data_dir))
    return scores.select(*_prediction_columns(QUALITY_THRESHOLD))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% shingle overlap and keep one per cluster."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.find_near_duplicates(
        docs, minhash.MinHashConfig(percent=NEAR_DUPLICATE_PERCENT)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site template."""
    return site_templates.extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.95 and keep one per cluster."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embeddings.find_near_duplicates(vectors, NEAR_DUPLICATE_COSINE)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
