"""Connected components of a graph that may be too large for one machine.

Uses the randomised contraction algorithm of Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020). Each iteration maps every node to the minimum of itself and its
neighbours under a random ordering. This removes about half of the nodes, even in one long chain, so
the total cost is a small multiple of the first iteration's. Iteration stops when no edges remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.storage.scratch import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to ``root``, the representative of its component.

    ``edges`` has two non-null columns of the same type. Edge direction, duplicates and self-loops
    are ignored.
    """
    remaining_edges = _distinct_links(edges)
    mappings = []
    while not remaining_edges.isEmpty():
        mapping = write_scratch_table(
            _min_neighbours(remaining_edges, len(mappings)), "moves"
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            remaining_edges = remaining_edges.join(
                mapping.toDF(endpoint, f"moved_{endpoint}"), endpoint
            ).drop(endpoint)
        remaining_edges = _distinct_links(remaining_edges)

    roots = (mappings.pop() if mappings else remaining_edges).toDF("node", "root")
    for mapping in reversed(mappings):
        resolved = mapping.join(roots.toDF("target", "root"), "target", "left")
        roots = resolved.select("node", F.coalesce("root", "target").alias("root"))
    return write_scratch_table(roots, "roots") if mappings else roots


def _distinct_links(edges: DataFrame) -> DataFrame:
    endpoints = F.least(*edges.columns).alias("a"), F.greatest(*edges.columns).alias(
        "b"
    )
    return write_scratch_table(
        edges.select(*endpoints).filter("a != b").distinct(), "links"
    )


def _min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to ``target``, the minimum of itself and its neighbours.

    Each ordering is used for two iterations, enough to contract a star of any size. The first is
    the nodes' natural ordering, under which a star centred on its smallest node needs only one.
    """
    seed = iteration // 2
    sort_keys = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0),
            F.col(endpoint).alias("target"),
        )
        for endpoint in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("lot")
        )
        .groupBy("node")
        .agg(F.min("lot")["target"].alias("target"))
    )
