"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets collapse into one node, which is indexed under each
   (coordinate, value) pair of its signature. Similar nodes collide in many of these posting lists.
2. Prefix filter: two nodes with enough collisions must collide in one of the few shortest lists of
   each. Only those lists are merged, so the long lists caused by boilerplate yield no candidates.
3. Skip filter: a pair's other collisions are counted by comparing signatures slice by slice. The
   pair is pruned once it cannot reach the threshold or is found to belong to an earlier list.
4. Candidate pairs are verified on the full sets. Each task emits only a spanning forest of links.

The filters follow Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches" (2008). A list too long for one task is first compared only with a pivot, its most typical
member, which clusters large groups of duplicates in linear time. Pairs that remain unconnected are
then compared in tiles.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm.arrays import (
    matrix_to_list_array,
    sizes_to_offsets,
    distinct,
    from_list_array,
    list_array_to_matrix,
    concat_ranges,
    rolling_hashes,
)
from dockwatch.llm.linking import tile_pair_mask, label_components, with_tiles
from dockwatch.llm.tasks import map_groups, map_texts, text_bytes
from dockwatch.llm.text import Words
from dockwatch.operators.components import connected_components
from dockwatch.operators.joins import join_summary
from dockwatch.storage.scratch import write_scratch_table

_ROW_KEY = ["id_hash", "text_hash"]
_STRETCH = 16
_SHINGLES_PER_LOAD = 2000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``percent``. ``miss_chance`` bounds the false-negative rate at the threshold; more
    similar pairs are missed far less often. Each task compares about ``tile_documents`` documents
    with as many others, or fewer if the documents are long.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 96
    miss_chance: float = 1e-6
    tile_documents: int = 384
    seed: int = 0

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that ``miss_chance`` allows, from the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_chance for probability in cdf))


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Text is split on whitespace with ASCII letters lowercased; a text shorter than a shingle counts
    as a single shingle. Shingles are compared by 64-bit hash. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the component's minimum id) and ``kept`` (whether the two ids are equal).

    Null or blank texts are never linked. There is one output row per input row: rows that share an
    id are compared like any others, and a row with a null id is kept only if every id in its
    component is null.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _find_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return exactly one ``kept`` row of ``docs`` per :func:`find_near_duplicates` component."""
    canonical_keys = (
        _find_components(docs, config)
        .filter("row = keeper AND n_shingles > 0")
        .select(*_ROW_KEY)
    )
    # Spark applies this window limit before and after the shuffle, however often a row repeats.
    row_number = F.row_number().over(Window.partitionBy(*_ROW_KEY).orderBy("id_hash"))
    deduplicated = (
        docs.select(*_row_key_columns(), F.struct("*").alias("content"))
        .withColumn("twin", row_number)
        .filter("twin = 1")
        .join(write_scratch_table(canonical_keys, "keepers"), _ROW_KEY)
    )
    blank_docs = docs.filter(F.isnull("text") | ~F.col("text").rlike(r"\S"))
    return deduplicated.select("content.*").union(blank_docs)


def _row_key_columns() -> list[Column]:
    """Return the hash keys used to join back to the input, even for rows with a null id."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _find_components(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    signatures = write_scratch_table(_compute_signatures(docs, config), "signatures")
    node_struct = F.struct(
        F.col("row").alias("node"), *_ROW_KEY, "n_shingles", "signature"
    )
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(node_struct).alias("first"))
    )
    nodes = write_scratch_table(nodes.select("digest", "first.*"), "nodes")
    prefixes = write_scratch_table(
        _compute_prefixes(nodes, config).join(nodes.drop("digest"), "node"), "prefixes"
    )
    candidate_keys = prefixes.select(*_ROW_KEY, "node")
    texts = (
        docs.select(*_row_key_columns(), text_bytes())
        .join(candidate_keys, _ROW_KEY)
        .dropDuplicates(_ROW_KEY)
    )
    links = _merge_posting_lists(
        prefixes, write_scratch_table(texts.select("node", "text"), "texts"), config
    )
    rows = signatures.join(nodes.select("digest", "node"), "digest", "left").selectExpr(
        "row",
        "doc_id",
        *_ROW_KEY,
        "n_shingles",
        "nvl(node, row) AS node",
        "text_hash AS tie_break",
    )
    return label_components(rows, links, "doc_id")


def compute_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words([text.lower() for text in texts])
    word_hashes = words.hashes()
    shingles = rolling_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count < shingle_words:
            shingle_sets.append(
                rolling_hashes(word_hashes[start : start + count], max(count, 1))
            )
        else:
            shingle_sets.append(
                distinct(shingles[start : start + count - shingle_words + 1])
            )
    return shingle_sets


def _compute_signatures(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    rng = np.random.default_rng(config.seed)
    multipliers = rng.integers(2**64, size=config.coordinates, dtype=np.uint64) | 1

    def compute_chunk_signatures(chunk):
        shingle_sets = compute_shingle_sets(
            chunk["text"].to_pylist(), config.shingle_words
        )
        sizes = np.array(list(map(len, shingle_sets)))
        shingles = np.concatenate(shingle_sets)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        # The high bits of a minimum are mostly zero, so use the low 32 bits as the value.
        signatures = np.zeros((len(shingle_sets), config.coordinates), np.int32)
        signatures[sizes > 0] = np.transpose(min_hashes).astype(np.int32)
        return {
            **dict(zip(chunk.schema.names, chunk.columns)),
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
            ],
            "signature": matrix_to_list_array(signatures),
        }

    schema = (
        "doc_id long, id_hash long, text_hash long, n_shingles long, digest binary, "
        "signature array<int>"
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint"), *_row_key_columns(), text_bytes()
    )
    return map_texts(rows, compute_chunk_signatures, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _compute_prefixes(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the ``prefix`` posting lists of each node that can reach the collision threshold.

    Lists are ordered shortest first and identified by ``bucket``, which packs the coordinate into
    the high 32 bits and the value into the low 32 bits.
    """
    postings = nodes.selectExpr(
        "node", "posexplode(signature) AS (coordinate, value)"
    ).selectExpr(
        "node", "shiftleft(bigint(coordinate), 32) | (value & 4294967295) AS bucket"
    )
    list_lengths = (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    return (
        join_summary(postings.hint("merge"), list_lengths, ["bucket"])
        .groupBy("node")
        .agg(
            F.expr("sort_array(collect_list(struct(length, bucket))).bucket AS shared"),
            F.sum("length").alias("typicality"),
        )
        .withColumn("spare", F.size("shared") - config.min_collisions)
        .filter("spare >= 0")
        .selectExpr("node", "typicality", "slice(shared, 1, spare + 1) AS prefix")
    )


def _merge_posting_lists(
    prefixes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return links that yield the same connected components as the full set of verified pairs."""
    postings = prefixes.selectExpr(
        *("node", "typicality", "explode(prefix) AS bucket"),
        f"1 + n_shingles DIV {_SHINGLES_PER_LOAD} AS load",
    )
    long_lists = (
        postings.groupBy("bucket")
        .agg(
            F.expr("max(struct(typicality, node)).node AS pivot"),
            F.sum("load").alias("total"),
        )
        .filter(F.col("total") > config.tile_documents)
        .selectExpr(
            "bucket", "pivot", f"ceil(total / {config.tile_documents}) AS chunks"
        )
    )
    long_lists = write_scratch_table(long_lists, "lists")
    chunks_expr = (
        "if(node = pivot, sequence(0, chunks - 1), array(pmod(xxhash64(node), chunks)))"
    )
    first_pass_tiles = (
        postings.join(long_lists, "bucket", "left")
        .withColumn("chunk", F.explode(F.expr(chunks_expr)))
        .selectExpr(
            *("node", "bucket", "node AS cluster", "xxhash64(bucket, chunk) AS tile"),
            "tinyint(nvl2(pivot, if(node = pivot, -1, 1), 0)) AS side",
        )
    )
    links = _find_verified_links(first_pass_tiles, prefixes, texts, config)
    if long_lists.isEmpty():
        return links
    roots = connected_components(links)
    long_postings = postings.join(long_lists, "bucket", "semi").join(
        roots, "node", "left"
    )
    long_postings = long_postings.selectExpr(
        "node", "bucket", "load", "nvl(root, node) AS cluster"
    )
    second_pass_tiles = with_tiles(long_postings, config.tile_documents)
    return roots.union(_find_verified_links(second_pass_tiles, prefixes, texts, config))


def _find_verified_links(
    tiles: DataFrame, prefixes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return links between clusters, shuffling each text only to tiles where it is a candidate."""
    sketches = prefixes.selectExpr(
        *("node", "n_shingles", "signature"),
        "transform(prefix, bucket -> smallint(shiftright(bucket, 32))) AS coordinates",
    )
    candidates = map_groups(
        tiles.hint("merge").join(sketches, "node"),
        "tile",
        lambda batch, offsets: _select_candidate_pairs(batch, offsets, config),
        "tile long, node long, cluster long, slot int, partners binary",
    )
    links = map_groups(
        candidates.hint("merge").join(texts, "node"),
        "tile",
        lambda batch, offsets: _verify_pairs(batch, offsets, config),
        "node long, root long",
    )
    return write_scratch_table(links, "links")


def _select_candidate_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, config: MinHashConfig
) -> dict:
    """Return each tile's nodes that are in a candidate pair, with a bitmap of partner slots."""
    signatures = list_array_to_matrix(batch["signature"])
    min_collisions = config.min_collisions
    sizes, sides, clusters = (
        batch[name].to_numpy() for name in ("n_shingles", "side", "cluster")
    )
    earlier_mask = _earlier_coordinates(batch, config.coordinates)
    row_indices, slots, partners = [], [], []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start == 1:
            continue
        tile = slice(start, end)
        size_mask = 100 * sizes[tile, None] >= config.percent * sizes[tile]
        a, b = np.nonzero(
            tile_pair_mask(sides[tile], clusters[tile]) & size_mask & size_mask.T
        )
        a, b = _skip_merge(
            a[a < b], b[a < b], signatures[tile], earlier_mask[tile], min_collisions
        )
        if len(a):
            adjacency = np.zeros((end - start, end - start), bool)
            adjacency[a, b] = True
            paired_slots = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
            row_indices += (start + paired_slots).tolist()
            slots += paired_slots.tolist()
            partners += map(bytes, np.packbits(adjacency[paired_slots], axis=1))
    candidates = batch.select(["tile", "node", "cluster"]).take(
        np.array(row_indices, np.int64)
    )
    return {
        **dict(zip(candidates.schema.names, candidates.columns)),
        "slot": slots,
        "partners": partners,
    }


def _earlier_coordinates(batch: pa.RecordBatch, n_coordinates: int) -> np.ndarray:
    """Return a mask, per posting, of the coordinates that precede its own in the node's prefix."""
    coordinates, offsets = from_list_array(batch["coordinates"])
    postings = np.arange(len(batch))
    ranks = np.full((len(batch), n_coordinates), len(coordinates))
    ranks[postings.repeat(np.diff(offsets)), coordinates] = np.arange(len(coordinates))
    return ranks < ranks[postings, batch["bucket"].to_numpy() >> 32][:, None]


def _skip_merge(
    a: np.ndarray,
    b: np.ndarray,
    signatures: np.ndarray,
    earlier_mask: np.ndarray,
    min_collisions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs with at least ``min_collisions`` collisions, none in an earlier posting list."""
    order = np.argsort(-earlier_mask.sum(axis=0), kind="stable")
    mismatch_budget = np.full(len(a), len(order) - min_collisions)
    for start in range(0, len(order), _STRETCH):
        if not len(a):
            break
        coordinates = order[start : start + _STRETCH]
        values = signatures.take(coordinates, axis=1)
        collisions = values.take(a, axis=0) == values.take(b, axis=0)
        mismatch_budget -= len(coordinates) - collisions.sum(axis=1)
        in_earlier_list = (
            collisions & earlier_mask.take(coordinates, axis=1).take(a, axis=0)
        ).any(axis=1)
        is_candidate = (mismatch_budget >= 0) & ~in_earlier_list
        a = a[is_candidate]
        b = b[is_candidate]
        mismatch_budget = mismatch_budget[is_candidate]
    return a, b


def _verify_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, config: MinHashConfig
) -> dict:
    """Verify each tile's candidate pairs and link each cluster to its lowest connected cluster."""
    clusters = batch["cluster"].to_numpy()
    slots = batch["slot"].to_numpy()
    roots = clusters.copy()
    partners = batch["partners"].to_pylist()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingle_sets = compute_shingle_sets(
            batch["text"][start:end].to_pylist(), config.shingle_words
        )
        bitmaps = np.frombuffer(b"".join(partners[start:end]), np.uint8).reshape(
            end - start, -1
        )
        candidate_mask = np.unpackbits(bitmaps, axis=1).view(bool)[:, slots[start:end]]
        _union_similar_sets(
            shingle_sets, candidate_mask, roots[start:end], config.percent
        )
    is_merged = roots != clusters
    return {"node": clusters[is_merged], "root": roots[is_merged]}


def _union_similar_sets(
    shingle_sets: list[np.ndarray],
    candidate_mask: np.ndarray,
    roots: np.ndarray,
    threshold_percent: int,
) -> None:
    """Merge the ``roots`` of similar sets in place, skipping pairs that are already connected."""
    sizes = np.array(list(map(len, shingle_sets)))
    offsets = sizes_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    in_current_set = np.zeros(len(unique_shingles), bool)
    for i in range(len(shingle_sets)):
        candidates = np.flatnonzero(candidate_mask[i] & (roots != roots[i]))
        if not len(candidates):
            continue
        current_ids = shingle_ids[offsets[i] : offsets[i + 1]]
        in_current_set[current_ids] = True
        matches = in_current_set[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_set[current_ids] = False
        overlaps = np.add.reduceat(matches, sizes_to_offsets(sizes[candidates])[:-1])
        is_similar = 100 * overlaps >= threshold_percent * (
            sizes[i] + sizes[candidates] - overlaps
        )
        linked_roots = np.append(roots[candidates[is_similar]], roots[i])
        roots[np.isin(roots, linked_roots)] = linked_roots.min()
