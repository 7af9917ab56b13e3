"""Document scoring by code length under context-tree weighting, with a unigram baseline.

In both models, a text's log probability is a sum over its keys: byte n-grams for the context tree
and words for the baseline. The first pass counts every key in the corpus, and the second sums their
log probabilities. Hot keys are broadcast and the rest are looked up with a join, so no key is ever
pruned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.arrays import (
    HashIndex,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from dockwatch.llm.context_tree import with_ngram_log_probabilities
from dockwatch.llm.tasks import map_texts, share, text_bytes, iter_text_chunks
from dockwatch.llm.text import LANE_BYTES, Words, sliding_lanes
from dockwatch.storage.scratch import write_scratch_table

# This byte never occurs in UTF-8. It marks the end of each text and pads its initial context.
BOUNDARY = b"\xff"

_WORD_KEY_FLAG = 1 << 63
_TRAINING_FLAG = 1 << 62
_COUNT_CHUNK_BYTES = 2 << 20
_KEYS_PER_PARTIAL_COUNT = 1 << 20


def score_documents(
    docs: DataFrame,
    train_filter: Column | None = None,
    depth: int = 4,
    max_broadcast_keys: int = 1 << 20,
) -> DataFrame:
    """Train on the rows matching ``train_filter`` (all rows by default) and score every row.

    ``depth`` is the maximum context length in bytes, and at most ``max_broadcast_keys`` keys are
    broadcast. ASCII letters are lower-cased. For each row (``doc_id``, ``text``), returns:

    - ``score``, the log10 probability of the text's ``n_bytes`` bytes and end marker under the
      weighted context tree, and ``bits_per_byte``, the code length, counting the marker as a byte;
    - ``base_score``, the log10 probability under a unigram model with add-one smoothing, where
      words are identified by 62-bit hashes;
    - ``n_tokens``, the word count plus the end marker, ``n_known``, the number of those tokens seen
      in training, and ``train_tokens``, the total number of training tokens.

    A null text is treated as empty and still has an end marker. Duplicate rows and rows with a null
    id are each counted and scored. With no training data, each byte costs eight bits and the
    baseline is zero.
    """
    if not 2 <= depth <= 6:
        raise ValueError("depth must be from 2 to 6 bytes")
    is_training = F.lit(True) if train_filter is None else train_filter.eqNullSafe(True)
    df = docs.select(
        F.col("doc_id").cast("bigint"), is_training.alias("learn"), text_bytes()
    )
    counts = write_scratch_table(_count_keys(df.drop("doc_id"), depth), "counts")
    word_counts = counts.filter("key < 0")
    train_tokens, vocab_size = word_counts.selectExpr(
        "zeroifnull(sum(seen))", "count_if(seen > 0)"
    ).first()
    unigrams = word_counts.withColumn(
        "log10_p", F.log10((F.col("seen") + 1) / (train_tokens + vocab_size + 1))
    )
    ngrams = with_ngram_log_probabilities(counts.filter("key >= 0"), depth)
    model = write_scratch_table(unigrams.unionByName(ngrams), "model")
    return _sum_row_values(df.drop("learn"), model, depth, max_broadcast_keys).select(
        *("doc_id", "n_tokens", "n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "n_bytes"),
        F.expr("-score * log2(10) / (n_bytes + 1) AS bits_per_byte"),
    )


def _ngram_keys(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key of every byte and end marker, and the per-text offsets."""
    sizes = np.array([len(text) + 1 for text in texts])
    data = (
        BOUNDARY * depth
        + (BOUNDARY * (depth + 1)).join(texts)
        + BOUNDARY * (depth + LANE_BYTES)
    )
    keys = sliding_lanes(data)[: (sizes + depth).sum()] & np.uint64(
        (1 << 8 * (depth + 1)) - 1
    )
    padding = concat_ranges(
        np.cumsum(sizes + depth) - depth, np.full(len(texts), depth)
    )
    return np.delete(keys, padding), sizes_to_offsets(sizes)


def _word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key of every word and end marker, and the per-text offsets."""
    words = Words(texts)
    keys = np.insert(words.hashes() >> 2, words.bounds[1:], 0) | np.uint64(
        _WORD_KEY_FLAG
    )
    return keys, sizes_to_offsets(words.counts + 1)


def _keys(chunk: pa.RecordBatch, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    texts = [text.lower() for text in chunk["text"].to_pylist()]
    yield _ngram_keys(texts, depth)
    yield _word_keys(texts)


def _count_keys(df: DataFrame, depth: int) -> DataFrame:
    """Count occurrences of each ``key`` in all rows (``uses``) and in training rows (``seen``)."""

    def count_partition(batches):
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for chunk in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
            training_flags = chunk["learn"].to_numpy(zero_copy_only=False) * np.uint64(
                _TRAINING_FLAG
            )
            partial_counts = [(keys, counts)]
            for chunk_keys, text_offsets in _keys(chunk, depth):
                chunk_keys |= training_flags.repeat(np.diff(text_offsets))
                chunk_keys.sort()
                key_offsets = run_offsets(chunk_keys)
                partial_counts.append(
                    (chunk_keys[key_offsets[:-1]], np.diff(key_offsets))
                )
            keys, counts = _merge_counts(*map(np.concatenate, zip(*partial_counts)))
            if len(keys) > _KEYS_PER_PARTIAL_COUNT:
                yield pa.record_batch({"marked": keys.view(np.int64), "n": counts})
                keys, counts = keys[:0], counts[:0]
        yield pa.record_batch({"marked": keys.view(np.int64), "n": counts})

    return (
        df.mapInArrow(count_partition, "marked long, n long")
        .groupBy(F.expr(f"marked & ~{_TRAINING_FLAG} AS key"))
        .agg(
            F.expr(f"sum(if(marked & {_TRAINING_FLAG} = 0, 0, n)) AS seen"),
            F.sum("n").alias("uses"),
        )
    )


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key. The input is a few sorted runs, so a stable sort only has to merge them."""
    order = np.argsort(keys, kind="stable")
    starts = run_offsets(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _find_hot_key_threshold(model: DataFrame, max_broadcast_keys: int) -> int:
    """Return the smallest power of two that at most ``max_broadcast_keys`` keys reach in ``uses``."""
    histogram = model.groupBy(F.length(F.bin("uses")).alias("digits")).count().collect()
    for bit_length, n_keys in sorted(histogram, reverse=True):
        max_broadcast_keys -= n_keys
        if max_broadcast_keys < 0:
            return 1 << bit_length
    return 1


def _sum_row_values(
    df: DataFrame, model: DataFrame, depth: int, max_broadcast_keys: int
) -> DataFrame:
    """Sum each row's log probabilities. Hot keys are broadcast to avoid skew in the join."""
    is_hot_key = F.col("uses") >= _find_hot_key_threshold(model, max_broadcast_keys)
    hot_keys = (
        model.filter(is_hot_key)
        .selectExpr("key", "log10_p", "seen > 0 AS known")
        .toArrow()
    )
    broadcast_lookup = share(
        df.sparkSession,
        (
            HashIndex(hot_keys["key"].to_numpy().view(np.uint64)),
            np.append(hot_keys["log10_p"].to_numpy(), 0),
            np.append(hot_keys["known"].to_numpy(), False),
        ),
    )

    def score_hot_keys(chunk):
        index, log10_p, is_known = broadcast_lookup.value

        def look_up(keys, offsets):
            indices = index.find(keys)
            misses = np.flatnonzero(indices == index.missing)
            rare_keys = to_list_array(
                keys[misses].view(np.int64), np.searchsorted(misses, offsets)
            )
            return (
                indices,
                np.add.reduceat(log10_p.take(indices), offsets[:-1]),
                rare_keys,
            )

        (ngrams, ngram_offsets), (tokens, token_offsets) = _keys(chunk, depth)
        _, score, rare_ngrams = look_up(ngrams, ngram_offsets)
        token_indices, base_score, rare_words = look_up(tokens, token_offsets)
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(ngram_offsets) - 1,
            "n_tokens": np.diff(token_offsets),
            "n_known": np.add.reduceat(
                is_known.take(token_indices), token_offsets[:-1]
            ),
            "base_score": base_score,
            "score": score,
            "rare_grams": rare_ngrams,
            "rare_words": rare_words,
        }

    schema = (
        "doc_id long, n_bytes long, n_tokens long, n_known long, base_score double, score double, "
        "rare_grams array<long>, rare_words array<long>"
    )
    partial_sums = map_texts(df, score_hot_keys, schema)
    partial_sums = write_scratch_table(
        partial_sums.withColumn("row", F.monotonically_increasing_id()), "sums"
    )
    rare_sums = (
        partial_sums.selectExpr("row", "explode(concat(rare_grams, rare_words)) AS key")
        .join(model.filter(~is_hot_key).hint("merge"), "key")
        .groupBy("row")
        .agg(
            F.expr("count_if(key < 0 AND seen > 0) AS rare_n_known"),
            F.expr("sum(if(key < 0, log10_p, 0)) AS rare_base_score"),
            F.expr("sum(if(key < 0, 0, log10_p)) AS rare_score"),
        )
    )
    sum_columns = ("n_known", "base_score", "score")
    return partial_sums.join(rare_sums, "row", "left").withColumns(
        {name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in sum_columns}
    )
