"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

The network is trained on a bounded sample of the labelled documents, then scores all documents
without a shuffle. Text is its only input. Thresholds are tuned on the scores of all labelled rows.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm import convnet
from dockwatch.llm.tables import clean_binary_labels, create_broadcast_table
from dockwatch.llm.tasks import share, text_bytes, make_text_udf
from dockwatch.operators.joins import join_summary
from dockwatch.storage.scratch import write_scratch_table

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityConfig:
    """Training and calibration settings for the classifier.

    The training sample is capped at ``sample_rows`` ids and ``sample_bytes`` of untruncated text
    per class. Texts longer than ``example_bytes`` are excluded to bound training batch size.
    Languages with fewer than ``min_examples`` in either class use the default ``threshold``.
    """

    label: str = "toxic"
    sample_rows: int = 3000
    sample_bytes: int = 8 << 20
    example_bytes: int = 256 << 10
    threshold: float = 0.3
    min_examples: int = 10
    seed: int = 0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Train on ``labels`` and classify each row (``doc_id``, ``text``, ``lang``) of ``docs``.

    Returns ``doc_id``, ``score`` (the probability of label 1), the ``threshold`` for the row's
    language, and ``rejected`` (``score >= threshold``). Null text is scored as empty text, and a
    null language uses the default threshold. Duplicate rows are all scored but are deduplicated
    for training. Null and conflicting labels are ignored. If either class has no examples, every
    score is the smoothed positive rate and nothing is rejected. Empty input produces an empty
    result.
    """
    classified = _classify(docs, F.col("doc_id"), labels, config)
    return classified.withColumnRenamed("carried", "doc_id")


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_toxicity` does not reject."""
    classified = _classify(docs, F.struct("*"), labels, config)
    return classified.filter("NOT rejected").select("carried.*")


def _classify(
    docs: DataFrame, passthrough: Column, labels: DataFrame, config: ToxicityConfig
) -> DataFrame:
    labels = write_scratch_table(clean_binary_labels(labels, config.label), "labels")
    class_counts = {0: 0, 1: 0} | dict(labels.groupBy("label").count().collect())
    positive_rate = (class_counts[1] + 1) / (class_counts[0] + class_counts[1] + 2)
    network = fit_network(docs, labels, positive_rate, config)
    score = F.lit(positive_rate)
    if network:
        broadcast_network = share(docs.sparkSession, network)
        score_udf = make_text_udf(
            lambda texts: {"p": broadcast_network.value.probabilities(texts)},
            "p double",
        )
        score = score_udf(text_bytes())["p"]
    scores = docs.select(
        passthrough.alias("carried"), "doc_id", "lang", score.alias("score")
    )
    scores = write_scratch_table(scores, "scores")
    thresholds = write_scratch_table(
        tune_language_thresholds(scores, labels, config), "thresholds"
    )
    threshold = F.coalesce("threshold", F.lit(config.threshold))
    return scores.join(thresholds, "lang", "left").select(
        *("carried", "score"),
        threshold.alias("threshold"),
        ((F.col("score") >= threshold) & F.lit(network is not None)).alias("rejected"),
    )


def fit_network(
    docs: DataFrame, labels: DataFrame, positive_rate: float, config: ToxicityConfig
) -> convnet.ConvNet | None:
    """Train on a stratified sample, then correct the bias term for the true class prior."""
    sample = (
        _sample_training_texts(docs, labels, config)
        .toArrow()
        .sort_by([("lot", "ascending")])
    )
    sample_labels = sample["label"].to_numpy()
    if len(np.unique(sample_labels)) < 2:
        return None
    network = convnet.train(sample["text"].to_pylist(), sample_labels, seed=config.seed)
    network.bias += _log_odds(positive_rate) - _log_odds(sample_labels.mean())
    return network


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig
) -> DataFrame:
    """Sample distinct labelled texts by hash, selecting ids first to avoid shuffling the corpus."""
    seed = F.lit(config.seed)
    clean, toxic = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64(seed, "doc_id"))
        .limit(config.sample_rows)
        for label in (0, 1)
    )
    sampled_ids = clean.union(toxic).toArrow().to_pydict()
    sampled_labels = create_broadcast_table(
        docs.sparkSession, sampled_ids, "doc_id bigint, label int"
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("lot")
    )
    return (
        docs.select("doc_id", text_bytes())
        .join(sampled_labels, "doc_id")
        .filter(F.length("text") <= config.example_bytes)
        .select(F.xxhash64(seed, "text", "label").alias("lot"), "label", "text")
        .distinct()
        .withColumn("reach", cumulative_bytes)
        .filter(F.col("reach") <= config.sample_bytes)
    )


def tune_language_thresholds(
    scores: DataFrame, labels: DataFrame, config: ToxicityConfig
) -> DataFrame:
    """Grid-search a ``threshold`` for each ``lang`` in steps of 0.01.

    Among thresholds with an F1 within one standard error of the best, the one closest to the
    default is chosen, to avoid overfitting to a few rows.
    """
    score_bucket = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = (
        join_summary(scores.filter("lang IS NOT NULL"), labels, ["doc_id"])
        .groupBy("lang", score_bucket.alias("step"))
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    candidates = (
        histogram.withColumn(
            "trial", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("trial") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.expr("least(sum(toxic), sum(clean)) AS examples"),
            F.expr("sum(if(step >= trial, toxic, 0)) AS caught"),
            F.expr("sum(if(step >= trial, clean, toxic)) AS mistakes"),
        )
        .filter(F.col("examples") >= max(config.min_examples, 1))
    )
    f1_denominator = F.expr("2 * caught + mistakes")
    f1 = 2 * F.col("caught") / f1_denominator
    f1_cutoff = F.max(f1 - F.sqrt(f1 * (1 - f1) / f1_denominator)).over(
        Window.partitionBy("lang")
    )
    nearest = F.min(F.struct(F.abs(F.col("threshold") - config.threshold), "threshold"))
    eligible = candidates.withColumn("good", f1 >= f1_cutoff).filter("good")
    return eligible.groupBy("lang").agg(nearest["threshold"].alias("threshold"))
