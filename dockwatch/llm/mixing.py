"""Mix sources to target weights using a multivariate-hypergeometric splitting tree.

Each source's documents are shuffled with a seed and repeated until they reach the source's target.
That stream is split into blocks, and the block count is the source's exact quota. A binary tree
over the output shards splits the quotas at every node with one multivariate-hypergeometric draw,
which is equivalent to a global shuffle of all blocks. Each shard computes its quotas by descending
the tree, takes that range of each source's permuted blocks, and shuffles their documents locally.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwatch.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from dockwatch.llm.tables import create_broadcast_table
from dockwatch.llm.tasks import map_texts, text_bytes
from dockwatch.llm.text import Words
from dockwatch.operators.joins import explode_counts
from dockwatch.operators.ranking import with_running_totals
from dockwatch.storage.scratch import write_scratch_table

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# NumPy's hypergeometric sampling is exact only for populations below one billion.
_MAX_BLOCKS = 500_000_000
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. It contains no document text.

    ``documents`` has each input row's ``doc_id``, ``source``, ``size`` in words, ``source_size``
    and its source's ``target``. ``draws`` has one row for each time a document is sampled, with
    its ``shard``. ``row`` is the join key between the two.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int
    seed: int

    def usage(self) -> DataFrame:
        """Return ``documents`` with each one's draw count (``uses``) and words drawn (``taken``)."""
        draw_counts = self.draws.groupBy("row").agg(F.count("*").alias("uses"))
        return self.documents.join(draw_counts, "row", "left").select(
            *("doc_id", "size", "source_size", "target"),
            (F.col("size") * F.zeroifnull("uses")).alias("taken"),
            F.zeroifnull("uses").alias("uses"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus from the plan's input rows, shuffled, one partition per shard.

        Rows with the same id, source and text are interchangeable and are deduplicated first. Each
        row is sent to a shard once, however often that shard draws it, and is replicated there.
        """
        dedup_window = Window.partitionBy("lot", "identity").orderBy("lot")
        deduplicated = (
            docs.select(*_row_key_columns(), F.struct("*").alias("content"))
            .withColumn("twin", F.row_number().over(dedup_window))
            .filter("twin = 1")
        )
        draw_counts = self.draws.groupBy("lot", "identity", "shard").agg(
            F.count("*").alias("uses")
        )
        return (
            deduplicated.join(draw_counts, ["lot", "identity"])
            .repartitionById(self.shards, "shard")
            .withColumn("use", F.explode(F.sequence(F.lit(1), "uses")))
            .withColumn("turn", F.xxhash64(F.lit(self.seed), "shard", "lot", "use"))
            .sortWithinPartitions("turn")
            .select("content.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 3,
    shard_words: int = 5_000_000,
    block_documents: int = 8,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix of rows (``doc_id``, ``source``, ``text``) with ``total_share`` of their words.

    ``weights`` maps each source to its weight, or is a callable that builds that mapping from the
    sorted list of sources (nulls last). Sources without a weight are excluded. Each source is
    capped at ``max_repeats`` epochs, and the excess is redistributed to the others by weight.
    Documents are sampled whole, so a source misses its target by at most half a document. Each
    shard gets about ``shard_words`` words.

    The plan depends on the rows and the seed, not on row order or partitioning. Null is treated as
    a regular source. Documents without words are never sampled. Duplicate rows and rows with a null
    id count as separate documents, and empty input gives an empty mix. One row per source is
    collected to the driver, so more than ``max_sources`` sources raises ``ValueError``.
    """
    spark = docs.sparkSession
    doc_sizes = explode_counts(
        write_scratch_table(_distinct_row_sizes(docs), "distinct")
    )
    doc_sizes = write_scratch_table(
        doc_sizes.withColumn("row", F.monotonically_increasing_id()), "sizes"
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size"), F.count_if(F.col("size") > 0)
    )
    source_totals = source_totals.limit(max_sources + 1).collect()
    if len(source_totals) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources: group them, or raise max_sources"
        )
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, counts = ([row[field] for row in source_totals] for field in range(3))
    weights = weights(names) if callable(weights) else weights
    targets = allocate_capped_targets(
        [Fraction(weights.get(name, 0)) for name in names],
        [Fraction(max_repeats) * size for size in sizes],
        Fraction(total_share) * sum(sizes),
    )
    source_columns = {
        "source": names,
        "stream": range(len(names)),
        "source_size": sizes,
        "count": counts,
        "target": [float(target) for target in targets],
        "epochs": [target // max(size, 1) for target, size in zip(targets, sizes)],
    }
    schema = "source string, stream int, source_size long, count long, target double, epochs long"
    sources = create_broadcast_table(spark, source_columns, schema)
    documents = doc_sizes.join(
        sources, doc_sizes.source.eqNullSafe(sources.source)
    ).drop(sources.source)

    source_streams = write_scratch_table(
        _build_source_streams(documents.filter("size > 0"), seed), "uses"
    )
    stream_lengths = np.zeros(len(names), np.int64)
    for stream, length in source_streams.groupBy("stream").count().collect():
        stream_lengths[stream] = length
    block_documents = max(
        block_documents, math.ceil(stream_lengths.sum() / _MAX_BLOCKS)
    )
    n_shards = max(1, math.ceil(sum(targets) / shard_words))
    blocks = _assign_blocks_to_shards(
        spark, -(-stream_lengths // block_documents), n_shards, seed
    )
    draws = source_streams.withColumn(
        "block", F.expr(f"position DIV {block_documents}")
    )
    draws = draws.join(blocks, ["stream", "block"]).drop("stream", "block", "position")
    return MixPlan(documents, draws, n_shards, seed)


def allocate_capped_targets(
    weights: Sequence[Fraction], caps: Sequence[Fraction], total: Fraction
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each target and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        targets[i] = min(caps[i], total * weights[i] / remaining_weight)
        total -= targets[i]
        remaining_weight -= weights[i]
    return targets


def _row_key_columns() -> list[Column]:
    """Return two hash columns that form a composite key over id, source and text."""
    row_hash = F.xxhash64("doc_id", "source", F.isnull("source"), "text")
    return [row_hash.alias("lot"), F.xxhash64("doc_id").alias("identity")]


def _distinct_row_sizes(docs: DataFrame) -> DataFrame:
    """Return each distinct row's word count (``size``) and number of occurrences (``count``)."""

    def count_words(chunk):
        columns = dict(zip(chunk.schema.names, chunk.columns))
        return {**columns, "size": Words(chunk["text"].to_pylist()).counts}

    id_col = F.col("doc_id").cast("bigint")
    source_col = F.col("source").cast("string")
    rows = docs.select(*_row_key_columns(), id_col, source_col, text_bytes())
    sizes = map_texts(
        rows,
        count_words,
        "lot long, identity long, doc_id long, source string, size long",
    )
    return sizes.groupBy(*sizes.columns).count()


def _build_source_streams(documents: DataFrame, seed: int) -> DataFrame:
    """Return one row per document draw, with its ``position`` in its source's stream.

    Full epochs come first, followed by the leading documents that fit in the remaining target. The
    document whose size is closest to the leftover gap is added last, if it narrows that gap. Each
    copy of a duplicate row gets its own sort key, so ranking the copies is spread across tasks.
    """
    sort_key = F.xxhash64(F.lit(seed), "lot", "copy")
    ranked = with_running_totals(
        documents.withColumn("rest", F.expr("target - epochs * source_size")),
        {"rank": F.lit(1), "reach": F.col("size")},
        order=[sort_key, F.col("identity"), F.col("row")],
        within=["stream"],
        section=F.shiftright(sort_key, 64 - _BUCKET_BITS),
    )
    ranked = write_scratch_table(ranked, "ranks")
    cutoffs = ranked.groupBy("stream").agg(
        F.expr("count_if(reach <= rest) AS fitting"),
        F.expr("max(rest) - max(if(reach <= rest, reach, 0)) AS gap"),
    )
    ranked = ranked.join(F.broadcast(cutoffs), "stream")
    best_fit_ranks = (
        ranked.filter("rank > fitting AND abs(size - gap) < gap")
        .groupBy("stream")
        .agg(F.expr("min(struct(abs(size - gap), rank)).rank AS closing"))
    )
    draw_count_expr = "epochs + int(rank <= fitting OR rank <=> closing)"
    epoch_offset_expr = "if(epoch = epochs AND rank <=> closing, fitting, rank - 1)"
    return (
        ranked.join(F.broadcast(best_fit_ranks), "stream", "left")
        .selectExpr(
            "*",
            f"posexplode(array_repeat(0, int({draw_count_expr}))) AS (epoch, unused)",
        )
        .withColumn("position", F.expr(f"epoch * count + {epoch_offset_expr}"))
        .select("row", "lot", "identity", "doc_id", "source", "stream", "position")
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Assign each (``stream``, ``block``) to a ``shard``. Shards are computed independently."""

    def sample_blocks(batches):
        for batch in batches:
            for shard_id in batch["id"].to_pylist():
                offsets, shard_quotas = compute_shard_quotas(
                    quotas, n_shards, shard_id, seed
                )
                streams = np.repeat(np.arange(len(quotas)), shard_quotas)
                blocks = permute_indices(
                    concat_ranges(offsets, shard_quotas),
                    quotas[streams],
                    streams + (seed << 32),
                )
                shard_ids = np.full(len(blocks), shard_id, np.int32)
                yield pa.record_batch(
                    {
                        "stream": streams.astype(np.int32),
                        "block": blocks,
                        "shard": shard_ids,
                    }
                )

    n_partitions = min(n_shards, spark.sparkContext.defaultParallelism)
    shards = spark.range(n_shards, numPartitions=n_partitions)
    # Without the hint, Spark would estimate the output size from the small input and broadcast it.
    return shards.mapInArrow(sample_blocks, "stream int, block long, shard int").hint(
        "merge"
    )


def compute_shard_quotas(
    quotas: np.ndarray, n_shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all preceding shards and to this shard."""
    total, start, end = int(quotas.sum()), 0, n_shards
    offsets = np.zeros_like(quotas)
    while end - start > 1:
        mid = (start + end) // 2
        left_capacity = total * mid // n_shards - total * start // n_shards
        left_quotas = np.random.default_rng(
            [seed, start, end]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard_id < mid:
            quotas, end = left_quotas, mid
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            start = mid
    return offsets, quotas


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    permuted = indices.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    keys = mix64(keys.astype(np.uint64) + GOLDEN_GAMMA)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(4):
            key = mix64(key)
            left, right = right, left ^ (mix64(right + key) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending].view(np.int64) >= sizes[pending]]
    return permuted.view(np.int64)
