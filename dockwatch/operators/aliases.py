"""Resolve station aliases that come from renames and known misspellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.clock import to_micros
from dockwatch.operators.components import connected_components


class AliasGroups:
    """Station names grouped by connected component of the undirected alias graph."""

    def __init__(self, aliases: DataFrame):
        self._links = aliases.filter(F.col("old_name") != F.col("new_name"))
        self._roots = connected_components(self._links.select("old_name", "new_name"))

    def with_group(self, df: DataFrame, name_col: str) -> DataFrame:
        """Add the alias ``group`` for ``name_col``. Aggregate to one row per name first."""
        joined = df.join(
            self._roots.withColumnRenamed("node", name_col), name_col, "left"
        )
        return joined.select(*df.columns, F.coalesce("root", name_col).alias("group"))

    def current_names(self) -> DataFrame:
        """Return the latest ``name`` of each ``group`` that has aliases, breaking ties by name."""
        recency_key = F.struct((-to_micros("changed_at")).alias("age"), "new_name")
        latest_renames = self._links.groupBy("new_name").agg(
            F.min(recency_key).alias("renaming")
        )
        return (
            self.with_group(latest_renames, "new_name")
            .groupBy("group")
            .agg(F.min("renaming")["new_name"].alias("name"))
        )
