"""Connected components via distributed union-find, using only DataFrame operations."""

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.storage import ScratchSpace


class UnionFind:
    """Disjoint sets of 64-bit nodes, each identified by its smallest node (the root).

    `parents` maps each non-root `node` to its `root`. Every step is either an aggregation with a map-side combine
    or a join on a unique key, so no set has to be collected in a single task.
    """

    def __init__(self, spark: SparkSession, scratch: ScratchSpace) -> None:
        self._scratch = scratch
        self.parents = spark.range(0).selectExpr("id AS node", "id AS root").limit(0)

    def find(self, df: DataFrame, node_column: str, root_column: str) -> DataFrame:
        """Look up the root of each node in `node_column` and store it in `root_column`."""
        parents = self.parents.toDF("_node", "_root")
        joined = df.join(parents, F.col(node_column) == F.col("_node"), "left")
        return joined.withColumn(root_column, F.coalesce("_root", node_column)).drop(
            "_node", "_root"
        )

    def union(self, edges: DataFrame) -> None:
        """Merge the sets containing each edge's endpoints, `low` and `high`.

        Each root is linked to its smallest neighbouring root, which at least halves the root count every two passes.
        """
        edges = self._between_roots(edges)
        if edges.isEmpty():
            return
        # Recurse on a separate union-find over the current roots. The contracted graph shrinks at each level.
        contracted = copy(self)
        contracted.parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        contracted._compress_paths()
        contracted.union(edges)
        self.parents = self._scratch.spool(
            contracted.find(self.parents, "root", "root").unionByName(
                contracted.parents
            )
        )

    def _between_roots(self, edges: DataFrame) -> DataFrame:
        root_edges = self.find(self.find(edges, "low", "low"), "high", "high").where(
            "low != high"
        )
        return self._scratch.spool(
            root_edges.selectExpr(
                "least(low, high) AS low", "greatest(low, high) AS high"
            )
        )

    def _compress_paths(self) -> None:
        """Apply pointer jumping until convergence. Each pass points nodes at their grandparents, halving all paths."""
        while True:
            grandparents = self._scratch.spool(
                self.find(self.parents, "root", "next_root")
            )
            self.parents = grandparents.selectExpr("node", "next_root AS root")
            if grandparents.where("root != next_root").isEmpty():
                return
