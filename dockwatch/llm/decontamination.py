"""Benchmark decontamination with a word-level Aho-Corasick automaton.

Questions and answers are normalised to lower-case alphanumeric words and split into sliding
windows. One automaton holds all the windows, so each document is scanned once, without a shuffle,
regardless of the number of windows. Matches are mapped back to character offsets in the original
text.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.arrays import (
    to_list_array,
    merge_intervals,
    concat_ranges,
    run_offsets,
)
from dockwatch.llm.tables import TEXT_KEY, with_text_key
from dockwatch.llm.tasks import share, text_bytes, make_text_udf
from dockwatch.llm.text import ALPHANUMERIC, Words
from dockwatch.storage.scratch import write_scratch_table

WINDOW_WORDS = 13
HIT_PERCENT = 5
# An automaton uses about 200 times as much memory as its input passages.
AUTOMATON_TEXT_BYTES = 1 << 20

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_MATCH_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find the benchmark passages in each row (``doc_id``, ``text``) of ``docs``.

    ``columns`` lists the passage columns of each ``item_id``, such as its question and answer. A
    passage shorter than ``window`` words forms a single window; one with no words is ignored.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matched window), ``item_ids``
    (sorted strings), ``spans`` (half-open word and character offsets) and ``contaminated``, which
    is true if there are matches and they cover at least ``hit_percent`` percent of the words.

    Rows are evaluated independently, including duplicates and rows with a null id. A null text has
    no words. Item ids are deduplicated; an item with a null id still matches but is not listed. An
    empty benchmark matches nothing. A benchmark larger than ``automaton_text_bytes`` is
    hash-partitioned into shards of about that size, each with its own automaton and scan, without
    affecting the result. Empty ``docs`` yields no rows.
    """
    df = docs.select(F.col("doc_id").alias("carried"), text_bytes())
    scanned = _scan(
        df,
        F.col("text"),
        _extract_passages(benchmark, columns),
        window,
        automaton_text_bytes,
    )
    return scanned.select(
        F.col("carried").alias("doc_id"), "found.*", _is_contaminated(hit_percent)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags as contaminated."""
    df = docs.select(F.struct("*").alias("carried"))
    passages = _extract_passages(benchmark, columns)
    scanned = _scan(
        df, text_bytes("carried.text"), passages, window, automaton_text_bytes
    )
    return scanned.filter(~_is_contaminated(hit_percent)).select("carried.*")


def _is_contaminated(hit_percent: int) -> Column:
    n_hit = F.col("found.n_hit")
    n_words = F.col("found.n_words")
    return ((n_hit > 0) & (n_hit * 100 >= n_words * hit_percent)).alias("contaminated")


def _extract_passages(benchmark: DataFrame, columns: Sequence[str]) -> DataFrame:
    texts = F.explode(F.array(*map(text_bytes, columns))).alias("text")
    return benchmark.select(F.col("item_id").cast("string"), texts).filter(
        "length(text) > 0"
    )


def _scan(
    df: DataFrame, text: Column, passages: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Add the ``found`` struct column, accumulating matches across benchmark shards.

    Only the matches, deduplicated by text, are materialised between shards, never the corpus.
    """
    passages = passages.distinct()
    total_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    keyed = with_text_key(df, text)
    for shard_id in range(n_shards):
        shard = passages.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        matcher = share(df.sparkSession, WindowMatcher(shard.collect(), window))
        scan_udf = make_text_udf(
            lambda *chunk, broadcast=matcher: broadcast.value.scan(*chunk),
            _MATCH_SCHEMA,
        )
        if shard_id:
            hits = df.filter("found.n_hit > 0").select(*TEXT_KEY, "found")
            hits = write_scratch_table(hits.dropDuplicates(TEXT_KEY), "hits")
            df = keyed.join(hits, TEXT_KEY, "left").withColumn(
                "found", scan_udf(text, "found")
            )
        else:
            df = keyed.withColumn("found", scan_udf(text))
    return df


class WindowMatcher:
    """Aho-Corasick matcher for all word windows in the given ``(item_id, text)`` passages.

    Each word is encoded as two symbols from two small, disjoint alphabets. This keeps the trie's
    depth and fan-out low, and ensures that matches align with word boundaries.
    """

    def __init__(self, passages: Iterable[tuple[str | None, bytes]], window: int):
        passages = list(passages)
        words = Words([bytes(text).lower() for _, text in passages], ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._radix = math.isqrt(len(self._vocabulary)) + 1
        symbols = self._spell(encoded.indices.to_numpy())
        items_by_pattern = defaultdict(set)
        for (item_id, _), first_word, end_word in zip(
            passages, words.bounds, words.bounds[1:]
        ):
            size = min(window, end_word - first_word)
            for start in range(first_word, end_word - size + 1) if size else ():
                items_by_pattern[symbols[2 * start : 2 * (start + size)]].add(item_id)
        self._sizes = np.array(
            [len(pattern) // 2 for pattern in items_by_pattern], np.int64
        )
        self._items = [
            tuple(item_ids - {None}) for item_ids in items_by_pattern.values()
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def _spell(self, word_ids: np.ndarray) -> str:
        high, low = np.divmod(word_ids, self._radix)
        symbols = np.stack([high + 1, low + 1 + self._radix], axis=1)
        return symbols.astype("<u2").tobytes().decode("utf-16-le")

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern id of every match."""
        if not self._items:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        word_ids = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        # A match cannot span an out-of-vocabulary word, so skip runs shorter than every pattern.
        offsets = run_offsets(word_ids >= 0)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_candidate = (word_ids[starts] >= 0) & (sizes >= self._sizes.min())
        positions = concat_ranges(starts[is_candidate], sizes[is_candidate])
        matches = self._automaton.iter(self._spell(word_ids[positions]))
        last_symbol, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        last_word = positions[last_symbol // 2]
        distance = self._sizes[pattern_ids] - 1
        first_word = positions[last_symbol // 2 - distance]
        text_end = words.bounds[np.searchsorted(words.bounds, first_word, "right")]
        is_valid = (last_word - first_word == distance) & (last_word < text_end)
        return first_word[is_valid], pattern_ids[is_valid]

    def scan(
        self, texts: list[bytes], previous_matches: pa.StructArray | None = None
    ) -> dict:
        """Find the matches in each text and merge them with those from a previous scan."""
        words = Words([text.lower() for text in texts], ALPHANUMERIC)
        first_word, pattern_ids = self._occurrences(words)
        end_word = first_word + self._sizes[pattern_ids]
        item_ids = [set() for _ in texts]
        text_indices = np.searchsorted(words.bounds, first_word, "right") - 1
        for text_index, pattern_id in set(
            zip(text_indices.tolist(), pattern_ids.tolist())
        ):
            item_ids[text_index].update(self._items[pattern_id])
        if previous_matches is not None:
            for ids, previous_ids in zip(
                item_ids, previous_matches.field("item_ids").to_pylist()
            ):
                ids.update(previous_ids or ())
            spans = previous_matches.field("spans")
            text_start = words.bounds[spans.value_parent_indices().to_numpy()]
            first_word = np.append(
                first_word, text_start + spans.flatten().field("first_word").to_numpy()
            )
            end_word = np.append(
                end_word, text_start + spans.flatten().field("end_word").to_numpy()
            )
        first_word, end_word = merge_intervals(first_word, end_word)
        text_indices = np.searchsorted(words.bounds, first_word, "right") - 1
        return {
            "n_words": words.counts,
            "n_hit": np.bincount(
                text_indices, end_word - first_word, len(texts)
            ).astype(np.int64),
            "item_ids": [sorted(ids) for ids in item_ids],
            "spans": _build_match_spans(words, text_indices, first_word, end_word),
        }


def _build_match_spans(
    words: Words, text_indices: np.ndarray, first_word: np.ndarray, end_word: np.ndarray
) -> pa.ListArray:
    """Build each text's list of matched spans, with word and character offsets."""
    continuations = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 0b10)
    byte_offsets = np.stack(
        [
            words.origins[text_indices],
            words.starts[first_word],
            words.ends[end_word - 1],
        ]
    )
    text_start, start, stop = byte_offsets - np.searchsorted(
        continuations, byte_offsets
    )
    fields = (
        first_word - words.bounds[text_indices],
        end_word - words.bounds[text_indices],
        start - text_start,
        stop - text_start,
    )
    spans = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    return to_list_array(spans, np.searchsorted(first_word, words.bounds))
