"""Context-tree weighting over bytes, computed from counts.

Each byte is decomposed into eight binary decisions, each with its own context tree over the
preceding bytes. A node mixes its Krichevsky-Trofimov (KT) estimate with the product of its
children, as in Willems, Shtarkov and Tjalkens, "The context-tree weighting method" (1995). These
block probabilities depend only on counts, so corpus order does not matter and subtrees can be
computed independently.

An n-gram key packs a byte and its ``depth`` bytes of context into one little-endian integer: the
predicted byte is the most significant, followed by the previous byte, and so on.
"""

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.arrays import matrix_to_list_array, list_array_to_matrix, run_offsets
from dockwatch.llm.tables import create_broadcast_table
from dockwatch.llm.tasks import map_groups
from dockwatch.storage.scratch import write_scratch_table

_BITS = range(8)
_HALF_INTEGER_LOG_GAMMA = np.array(
    [math.lgamma(max(twice_x, 1) / 2) for twice_x in range(256)]
)


def with_ngram_log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``log10_p``, the log probability of each n-gram's last byte given its context.

    ``ngrams`` has one row per ``key``, with its training count ``seen`` (possibly zero) and a
    pass-through ``uses`` column. Subtrees rooted at the last two context bytes are weighted on the
    executors, and each has at most 256 ** (depth - 1) n-grams. The top two levels, at most 65,536
    rows, are collected to the driver.
    """

    def weight_subtrees(batch, _):
        keys = batch["key"].to_numpy()
        train_counts = batch["seen"].to_numpy()
        estimates, _, evidence = _weight_levels(
            keys, train_counts, depth, range(depth, 1, -1)
        )
        columns = dict(zip(batch.schema.names, batch.columns))
        return {
            **columns,
            "below": matrix_to_list_array(estimates),
            "evidence": matrix_to_list_array(evidence),
        }

    schema = (
        "key long, seen long, uses long, below array<double>, evidence array<double>"
    )
    subtree_key = F.shiftright("key", 8 * (depth - 2)) % (1 << 16)
    subtrees = map_groups(
        ngrams.withColumn("subtree", subtree_key), "subtree", weight_subtrees, schema
    )
    subtrees = write_scratch_table(subtrees, "subtrees").withColumn(
        "pair", F.shiftright("key", 8 * (depth - 1))
    )
    prob_expr = " * ".join(
        f"(own[{bit}] + passed[{bit}] * below[{bit}])" for bit in _BITS
    )
    return subtrees.join(_weight_top_levels(subtrees), "pair").selectExpr(
        "key", "seen", "uses", f"log10({prob_expr}) AS log10_p"
    )


def _weight_top_levels(subtrees: DataFrame) -> DataFrame:
    evidence = F.array(*[F.sum(F.col("evidence")[bit]) for bit in _BITS]).alias(
        "evidence"
    )
    totals = (
        subtrees.groupBy("pair")
        .agg(F.sum("seen").alias("seen"), evidence)
        .toArrow()
        .sort_by("pair")
    )
    columns = {"pair": totals["pair"], "own": [], "passed": []}
    if len(totals):
        child_evidence = list_array_to_matrix(totals["evidence"].combine_chunks())
        partial_prob, child_weight, _ = _weight_levels(
            totals["pair"].to_numpy(),
            totals["seen"].to_numpy(),
            1,
            (1, 0),
            child_evidence,
        )
        columns.update(
            own=matrix_to_list_array(partial_prob),
            passed=matrix_to_list_array(child_weight),
        )
    schema = "pair long, own array<double>, passed array<double>"
    return create_broadcast_table(subtrees.sparkSession, columns, schema)


def _weight_levels(
    ngrams: np.ndarray,
    train_counts: np.ndarray,
    depth: int,
    levels: Iterable[int],
    child_evidence: np.ndarray | None = None,
) -> np.ndarray:
    """Mix the KT estimates at the given levels, deepest first, along each n-gram's eight paths.

    Returns ``partial_prob``, ``child_weight`` and ``evidence``, each with one row per n-gram and
    one column per bit. If the deeper levels assign a bit probability p, the mixed probability is
    ``partial_prob + child_weight * p``. ``evidence`` is the log weighted block probability of each
    node at the last level, stored on one of its n-grams. Nodes at the first level are treated as
    leaves unless ``child_evidence`` is provided.
    """
    results = np.empty((3, len(ngrams), len(_BITS)))
    symbols = ngrams >> 8 * depth
    contexts = ngrams & ((1 << 8 * depth) - 1)
    for bit in _BITS:
        paths = symbols >> (8 - bit) << 8 * depth | contexts
        order = np.argsort(paths)
        paths = paths[order]
        counts = train_counts[order]
        is_one = symbols[order] >> (7 - bit) & 1
        evidence = None if child_evidence is None else child_evidence[order, bit]
        partial_prob = np.zeros(len(ngrams))
        child_weight = np.ones(len(ngrams))
        for level in levels:
            node_offsets = run_offsets(paths >> 8 * (depth - level))
            starts = node_offsets[:-1]
            sizes = np.diff(node_offsets)
            total = np.add.reduceat(counts, starts)
            ones = np.add.reduceat(counts * is_one, starts)
            log_weighted = log_kt = _kt_log_probability(total - ones, ones)
            split_prob = np.zeros(len(ngrams))
            if evidence is not None:
                log_children = np.add.reduceat(evidence, starts)
                log_weighted = np.logaddexp(log_kt, log_children) - math.log(2)
                split_prob = np.exp(-np.logaddexp(0, log_kt - log_children)).repeat(
                    sizes
                )
            bit_counts = np.where(
                is_one, ones.repeat(sizes), (total - ones).repeat(sizes)
            )
            estimate = (bit_counts + 0.5) / (total.repeat(sizes) + 1)
            partial_prob = (1 - split_prob) * estimate + split_prob * partial_prob
            child_weight = split_prob * child_weight
            evidence = np.zeros(len(ngrams))
            evidence[starts] = log_weighted
        results[:, order, bit] = partial_prob, child_weight, evidence
    return results


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log KT probability of a sequence with the given counts of zeros and ones."""
    numerator = _log_gamma_of_half(2 * zeros + 1) + _log_gamma_of_half(2 * ones + 1)
    return numerator - _log_gamma_of_half(2 * (zeros + ones) + 2) - math.log(math.pi)


def _log_gamma_of_half(twice_x: np.ndarray) -> np.ndarray:
    """Compute ``lgamma(twice_x / 2)`` by table lookup for small values, else Stirling's series."""
    table, x = _HALF_INTEGER_LOG_GAMMA, twice_x / 2
    series = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(math.tau) / 2
        + (1 / 12 - 1 / (360 * x * x)) / x
    )
    return np.where(twice_x < len(table), table.take(twice_x, mode="clip"), series)
