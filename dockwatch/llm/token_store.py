"""Store token ids in ORC files, ordered by document id.

A store is a directory with two tables. ``tokens`` has one row per document and one file per shard
(a ``doc_id`` range). ORC run-length encodes the integers in stripes that are read in parallel, and
its statistics, row indexes and Bloom filters on ``doc_id`` let a lookup skip nearly all stripes.
``manifest`` has one row per shard and is written last, so its presence marks a complete store.
"""

import os
import string
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dockwatch.llm.arrays import (
    HashIndex,
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    concat_ranges,
)
from dockwatch.llm.tasks import arrow_schema, share, text_bytes, iter_text_chunks
from dockwatch.llm.text import LANE_BYTES, hash_spans

STRIPE_BYTES = 16 << 20
INDEX_STRIDE_ROWS = 1000

_TOKEN_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_CHUNK_BYTES = 1 << 20
_MAX_CACHED_PIECES = 2_000_000
_TEXTS_PER_CALL = 256
_MAX_WHITESPACE_CODEPOINT = 0x3000


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of the named tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``end_id`` to each and write to ``path``.

    The path must not exist yet. If ``shards`` is unset, adaptive query execution sizes the files.
    Null or empty text produces only the end id. Rows with duplicate ids are all kept, ordered by
    text hash, and null ids sort last. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
    encoder = share(spark, CachingEncoder(Tokenizer.from_file(tokenizer_path), end_id))
    output_schema = arrow_schema(_TOKEN_SCHEMA)

    def encode_shard(batches):
        # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        offset = 0
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            ids, doc_offsets = encoder.value.encode(chunk["text"].to_pylist())
            columns = {
                "doc_id": chunk["doc_id"],
                "shard": np.full(len(chunk), TaskContext.get().partitionId(), np.int32),
                "offset": offset + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": to_list_array(ids, doc_offsets),
            }
            offset += len(ids)
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": INDEX_STRIDE_ROWS,
        "orc.rows.between.memory.checks": INDEX_STRIDE_ROWS,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded = _range_partition_and_sort(docs, shards).mapInArrow(
        encode_shard, _TOKEN_SCHEMA
    )
    encoded.write.options(**options).orc(f"{path}/tokens")
    _build_manifest(spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")).write.orc(
        f"{path}/manifest"
    )


def _range_partition_and_sort(docs: DataFrame, shards: int | None) -> DataFrame:
    """Range-partition and sort documents, splitting heavy duplicates by source partition."""
    source_partition = F.spark_partition_id().alias("origin")
    df = docs.select(F.col("doc_id").cast("bigint"), text_bytes(), source_partition)
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    df = (
        df.repartitionByRange(shards, *sort_keys)
        if shards
        else df.repartitionByRange(*sort_keys)
    )
    return df.sortWithinPartitions(*sort_keys).drop("origin")


def _build_manifest(tokens: DataFrame) -> DataFrame:
    shard_stats = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
    return shard_stats.withColumn("start", cumulative_tokens - F.col("tokens"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` from a store.

    Filters on ``doc_id`` are pushed down to ORC. The manifest (one row per file) is broadcast.
    """
    manifest = spark.read.schema("shard int, start bigint").orc(f"{path}/manifest")
    tokens = (
        spark.read.schema(_TOKEN_SCHEMA)
        .orc(f"{path}/tokens")
        .join(F.broadcast(manifest), "shard")
    )
    return tokens.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def compute_token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def checksum_batches(batches):
        for batch in batches:
            ids, offsets = from_list_array(batch["ids"])
            ids = ids.astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return tokens.mapInArrow(
        checksum_batches, tokens.drop("ids").schema.add("ids_crc32", "long")
    )


class CachingEncoder:
    """Tokenizer wrapper that caches repeated words and returns the same ids as full-text encoding.

    Byte-level BPE never merges across the start of whitespace or a letter-to-punctuation boundary.
    Texts are split at those points, and the pieces are looked up in a bounded cache keyed by 64-bit
    hash. Other tokenizer types bypass the cache and encode the full text.
    """

    def __init__(
        self, tokenizer: Tokenizer, end_id: int, cached_pieces: int = _MAX_CACHED_PIECES
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._cached_pieces = cached_pieces
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._cuts = (
            _build_safe_split_table(added_tokens)
            if _is_plain_byte_level(tokenizer, added_tokens)
            else None
        )
        self._empty_cache(0)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end id after each text, and per-text offsets."""
        ids, offsets = (
            self._tokenize(texts) if self._cuts is None else self._assemble(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = array("i"), []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            raw_batch = texts[start : start + _TEXTS_PER_CALL]
            batch = [text.decode(errors="replace") for text in raw_batch]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                sizes.append(len(encoding))
        return np.array(ids, np.int32), sizes_to_offsets(sizes)

    def _assemble(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join([*texts, bytes(LANE_BYTES)])
        byte_offsets = sizes_to_offsets(list(map(len, texts)))
        split_mask = np.append(
            True, self._cuts[np.ndarray(byte_offsets[-1], "<u2", data, strides=(1,))]
        )
        split_mask[byte_offsets] = True
        split_points = np.flatnonzero(split_mask)
        cache_indices = self._cached(data, split_points[:-1], split_points[1:])
        starts = self._bounds.take(cache_indices)
        sizes = self._bounds.take(cache_indices + 1) - starts
        token_offsets = sizes_to_offsets(sizes)[
            np.searchsorted(split_points, byte_offsets)
        ]
        return self._ids.take(concat_ranges(starts, sizes)), token_offsets

    def _cached(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each piece's cache index, encoding misses. Resets the cache if they do not fit."""
        hashes = hash_spans(data, starts, ends)
        cache_indices = self._index.find(hashes)
        misses = np.flatnonzero(cache_indices == self._index.missing)
        unique_misses = misses[np.unique(hashes[misses], return_index=True)[1]]
        if self._index.size + len(unique_misses) > self._index.missing:
            self._empty_cache(max(self._cached_pieces, len(hashes)))
            return self._cached(data, starts, ends)
        spans = zip(starts[unique_misses].tolist(), ends[unique_misses].tolist())
        ids, offsets = self._tokenize([data[start:end] for start, end in spans])
        self._bounds = np.append(self._bounds, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        self._index.add(hashes[unique_misses])
        cache_indices[misses] = self._index.find(hashes[misses])
        return cache_indices

    def _empty_cache(self, capacity: int) -> None:
        self._index = HashIndex(np.empty(0, np.uint64), capacity)
        self._ids, self._bounds = np.empty(0, np.int32), np.zeros(1, np.int64)


def _is_plain_byte_level(tokenizer: Tokenizer, added_tokens) -> bool:
    """Return whether the tokenizer splits text using only the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _build_safe_split_table(added_tokens) -> np.ndarray:
    """Build a mask of byte pairs that are safe to split, indexed by little-endian uint16."""
    is_safe = np.zeros((256, 256), bool)
    is_safe[:, list(b" \n")] = True
    whitespace = filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODEPOINT + 1)))
    is_safe[[char.encode()[-1] for char in whitespace]] = False
    is_safe[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in added_tokens:
        token_bytes = list(token.content.encode())
        is_safe[token_bytes[:-1], token_bytes[1:]] = False
    return is_safe.T.ravel()
