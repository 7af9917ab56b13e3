"""Repeated-passage removal using prefix-partitioned, word-level suffix trees.

As in Mansour et al., "ERA: efficient serial and parallel suffix tree construction" (2011), suffixes
are partitioned by prefixes that are extended until each group fits in memory. A task then builds
each group's subtree, and finds repeats by extending its deep internal nodes to the left.

The tree is sparse to avoid shuffling the corpus once per word. Each window of the minimum repeat
length indexes only the suffix starting at its *minimizer*, the n-gram with the smallest hash (the
``head`` column). Identical windows select the same minimizer, so no repeat is missed. Suffixes with
a unique minimizer would be shallow leaves, and are pruned before their words are shuffled. The
trees compare actual words rather than hashes.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    merge_intervals,
    mix64,
    concat_ranges,
    run_offsets,
    rolling_hashes,
    segment_sums,
)
from dockwatch.llm.tables import TEXT_KEY, TEXT_KEY_FIELDS, with_text_key
from dockwatch.llm.tasks import map_groups, map_texts, text_bytes
from dockwatch.llm.text import Words
from dockwatch.operators.joins import join_summary
from dockwatch.storage.scratch import write_scratch_table


def remove_repeats(
    docs: DataFrame, min_words: int = 35, max_group_size: int = 20_000
) -> DataFrame:
    """Remove every passage that occurs more than once from the (``doc_id``, ``text``) rows.

    A word is removed if it is in a window of ``min_words`` words that also occurs at another
    position, in the same row or another. All occurrences are removed. Each subtree holds at most
    ``max_group_size`` suffixes.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (maximal repeats as half-open word
    ranges) and ``text`` (the remaining words, joined by single spaces). Null text is treated as
    empty. Duplicate rows count as repeats, and texts shorter than ``min_words`` keep all their
    words. There is one output row per input row, including rows with null or duplicate ids.
    """
    if min_words < 1 or max_group_size < 1:
        raise ValueError("min_words and group_suffixes must be positive")
    keyed_docs = with_text_key(
        docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    )
    partitioned, hot_suffixes = _partition_by_prefix(
        _extract_suffixes(keyed_docs, min_words), min_words, max_group_size
    )
    schema = f"{TEXT_KEY_FIELDS}, starts array<int>, skip int, size int"
    repeats = map_groups(
        partitioned, "prefix", lambda batch, _: _find_repeats(batch, min_words), schema
    )
    if hot_suffixes is not None:
        repeats = repeats.unionByName(_find_hot_key_repeats(hot_suffixes, min_words))
    spans = repeats.groupBy(*TEXT_KEY).agg(
        F.expr("collect_list(struct(starts, skip, size)) AS spans")
    )
    return map_texts(
        keyed_docs.join(write_scratch_table(spans, "repeats"), TEXT_KEY, "left").drop(
            *TEXT_KEY
        ),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<first_word: long, end_word: long>>, text binary",
    ).withColumn("text", F.col("text").cast("string"))


def _minimizer_words(min_words: int) -> int:
    return max(1, min_words // 3)


class _SelectedSuffixes(NamedTuple):
    """Suffixes, each with its minimizer hash and the run of windows that selected it."""

    owners: np.ndarray
    positions: np.ndarray
    heads: np.ndarray
    first_windows: np.ndarray
    window_counts: np.ndarray


def _select_suffixes(
    words: Words, word_hashes: np.ndarray, min_words: int
) -> _SelectedSuffixes:
    """Select the suffix at each window's minimizer, breaking ties by leftmost position."""
    ngram_hashes = rolling_hashes(word_hashes, _minimizer_words(min_words))
    minima = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = min_words - _minimizer_words(min_words) + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    minimizer_positions = (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
    offsets = run_offsets(minimizer_positions)
    positions = minimizer_positions[offsets[:-1]]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    return _SelectedSuffixes(
        text_indices,
        positions,
        ngram_hashes[positions],
        window_starts[offsets[:-1]],
        np.diff(offsets),
    )


def _group_hashes_by_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order that groups entries by (text, hash), and the group offsets."""
    keys = hashes + mix64(text_indices.view(np.uint64))
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(text_indices[order], kind="stable")]
    return order, run_offsets(keys[order])


def _find_repeated_minimizers(docs: DataFrame, min_words: int) -> DataFrame:
    """Collect each text's repeated minimizer hashes as ``heads``, omitting texts with none."""

    def extract_minimizers(chunk):
        words = Words(chunk["text"].to_pylist())
        selected = _select_suffixes(words, words.hashes(), min_words)
        order, offsets = _group_hashes_by_text(selected.owners, selected.heads)
        first_indices = order[offsets[:-1]]
        key_columns = {
            name: chunk[name].take(selected.owners[first_indices]) for name in TEXT_KEY
        }
        return {
            **key_columns,
            "head": selected.heads[first_indices].view(np.int64),
            "uses": np.diff(offsets),
        }

    minimizers = map_texts(
        docs.drop("doc_id"),
        extract_minimizers,
        f"{TEXT_KEY_FIELDS}, head long, uses long",
    )
    minimizers = write_scratch_table(minimizers, "heads")
    repeated = (
        minimizers.groupBy("head").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    matches = join_summary(minimizers, repeated.select("head"), ["head"], "semi")
    return write_scratch_table(
        matches.groupBy(*TEXT_KEY).agg(F.collect_set("head").alias("heads")),
        "recurring",
    )


def _extract_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Extract the suffixes to index, each with a ``context`` spanning the windows that selected it.

    ``lead`` is the suffix's word offset within its context. ``starts`` lists the context's
    positions in the text, and ``uses`` counts its occurrences across all copies of the text.
    """

    def extract_chunk_suffixes(chunk):
        words = Words(chunk["text"].to_pylist())
        word_hashes = words.hashes()
        selected = _select_suffixes(words, word_hashes, min_words)
        is_repeated = np.isin(
            selected.heads.view(np.int64), chunk["heads"].flatten().to_numpy()
        )
        text_indices, positions, _, starts, window_counts = (
            field[is_repeated] for field in selected
        )
        window_hashes = rolling_hashes(word_hashes, min_words)
        end_hashes = mix64(
            window_hashes[starts + window_counts - 1] + window_counts.view(np.uint64)
        )
        order, offsets = _group_hashes_by_text(
            text_indices, window_hashes[starts] ^ end_hashes
        )
        first_indices = order[offsets[:-1]]
        sizes = window_counts[first_indices] + min_words - 1
        contexts = words.strings().take(concat_ranges(starts[first_indices], sizes))
        return {
            **{
                name: chunk[name].take(text_indices[first_indices]) for name in TEXT_KEY
            },
            "starts": to_list_array(
                (starts - words.bounds[text_indices])[order], offsets
            ),
            "uses": np.diff(offsets)
            * chunk["copies"].to_numpy()[text_indices[first_indices]],
            "lead": (positions - starts)[first_indices],
            "context": _join_words(contexts, sizes_to_offsets(sizes)),
        }

    distinct_texts = docs.groupBy(*TEXT_KEY).agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    candidates = distinct_texts.join(
        _find_repeated_minimizers(docs, min_words), TEXT_KEY
    )
    schema = (
        f"{TEXT_KEY_FIELDS}, starts array<int>, uses long, lead int, context binary"
    )
    return write_scratch_table(
        map_texts(candidates, extract_chunk_suffixes, schema), "suffixes"
    )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(words, offsets), pa.scalar(b" ", words.type))


def _context_slice_sql(start: str, size: int) -> str:
    """Build SQL that extracts ``size`` words from ``context``, starting at word ``start``."""
    return f"substring_index(substring_index(string(context), ' ', {start} + {size}), ' ', -{size})"


def _partition_by_prefix(
    suffixes: DataFrame, min_words: int, max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Key each suffix by the hash of its shortest ``prefix`` whose group fits ``max_group_size``.

    Each pass doubles the prefix length for oversized groups only. Suffixes whose full minimizer is
    still a hot key are returned as a second DataFrame, or None if there are none.
    """
    partitioned = []
    prefix_length = 0
    max_prefix_length = _minimizer_words(min_words)
    while suffixes is not None and prefix_length < max_prefix_length:
        prefix_length = min(max(1, 2 * prefix_length), max_prefix_length)
        keyed = suffixes.withColumn(
            "prefix", F.xxhash64(F.expr(_context_slice_sql("lead", prefix_length)))
        )
        group_sizes = keyed.groupBy("prefix").count()
        hot_prefixes = write_scratch_table(
            group_sizes.filter(F.col("count") > max_group_size), "prefixes"
        )
        partitioned.append(keyed.join(hot_prefixes, "prefix", "anti"))
        suffixes = None
        if not hot_prefixes.isEmpty():
            suffixes = write_scratch_table(
                keyed.join(hot_prefixes, "prefix", "semi").drop("prefix"), "suffixes"
            )
    return reduce(DataFrame.unionByName, partitioned), suffixes


class _Trie:
    """A compressed trie of matrix rows, stored as sorted leaves and their common prefix lengths."""

    def __init__(self, paths: np.ndarray):
        self._leaves = np.argsort(paths.view(f"S{paths[0].nbytes}").ravel())
        mismatches = np.diff(paths[self._leaves], axis=0) != 0
        self._depths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), paths.shape[1]
        )

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of the first node at ``depth`` or deeper on each row's path."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = sizes_to_offsets(self._depths < depth)
        return node_ids


def _find_repeats(suffixes: pa.RecordBatch, min_words: int) -> dict:
    """Build subtrees for a batch of complete groups and return the repeated span of each context.

    The window starting ``lead`` words before a suffix is repeated if another leaf shares its
    ancestor at depth ``min_words - lead`` and is preceded by the same ``lead`` words.
    """
    words = Words(suffixes["context"].to_pylist())
    word_ids = np.append(
        words.strings().dictionary_encode().indices.to_numpy(), np.int32(-1)
    )
    leads = suffixes["lead"].to_numpy()
    occurrences = suffixes["uses"].to_numpy()
    starts = words.bounds[:-1, None]
    ends = words.bounds[1:, None]

    def build_trie(offsets: np.ndarray) -> _Trie:
        positions = starts + leads[:, None] + offsets
        return _Trie(
            word_ids[
                np.where((positions >= starts) & (positions < ends), positions, -1)
            ]
        )

    forward_trie = build_trie(np.arange(min_words))
    backward_trie = build_trie(-1 - np.arange(leads.max() + 1))
    span_starts, span_ends = np.zeros((2, len(suffixes)), np.int32)
    for lead in range(leads.max() + 1):
        window_starts = leads - lead
        leaves = np.flatnonzero(
            (window_starts >= 0) & (window_starts + min_words <= words.counts)
        )
        window_keys = forward_trie.nodes(min_words - lead) * len(
            suffixes
        ) + backward_trie.nodes(lead)
        group_ids = np.unique(window_keys[leaves], return_inverse=True)[1]
        repeated = leaves[np.bincount(group_ids, occurrences[leaves])[group_ids] > 1]
        span_starts[repeated] = window_starts[repeated]
        span_ends[repeated] = np.maximum(
            span_ends[repeated], window_starts[repeated] + min_words
        )
    matches = np.flatnonzero(span_ends)
    columns = {name: suffixes[name].take(matches) for name in (*TEXT_KEY, "starts")}
    return {
        **columns,
        "skip": span_starts[matches],
        "size": (span_ends - span_starts)[matches],
    }


def _find_hot_key_repeats(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Like :func:`_find_repeats`, for minimizers too frequent for one task, as in boilerplate.

    Each window becomes its own suffix, with the whole window as its prefix. Each group is then a
    single node, whose leaves can be counted across tasks without shuffling them to one partition.
    """
    last_start_sql = f"size(split(string(context), ' ')) - {min_words}"
    leaves = suffixes.selectExpr(
        "*", f"explode(sequence(0, {last_start_sql})) AS skip"
    ).selectExpr(
        *TEXT_KEY,
        "starts",
        "uses",
        "skip",
        f"unhex(md5({_context_slice_sql('skip', min_words)})) AS node",
    )
    internal_nodes = (
        leaves.groupBy("node").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    return (
        join_summary(leaves, internal_nodes.select("node"), ["node"], "semi")
        .groupBy(*TEXT_KEY, "starts")
        .agg(
            F.min("skip").alias("skip"),
            F.expr(f"max(skip) - min(skip) + {min_words} AS size"),
        )
    )


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"].to_pylist())
    repeats = chunk["spans"].flatten()
    starts, offsets = from_list_array(repeats.field("starts"))
    text_starts = words.bounds[chunk["spans"].value_parent_indices().to_numpy()]
    starts = starts + (text_starts + repeats.field("skip").to_numpy()).repeat(
        np.diff(offsets)
    )
    ends = starts + repeats.field("size").to_numpy().repeat(np.diff(offsets))
    starts, ends = merge_intervals(starts, ends)
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    span_offsets = np.searchsorted(starts, words.bounds)
    removed_counts = segment_sums(ends - starts, span_offsets)
    text_starts = words.bounds[:-1].repeat(np.diff(span_offsets))
    spans = pa.record_batch(
        {"first_word": starts - text_starts, "end_word": ends - text_starts}
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "n_removed": removed_counts,
        "spans": to_list_array(spans.to_struct_array(), span_offsets),
        "text": _join_words(
            words.strings().filter(keep_mask),
            sizes_to_offsets(words.counts - removed_counts),
        ),
    }
