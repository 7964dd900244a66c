"""Cluster verified near-duplicates from MinHash buckets using only DataFrame operations.

Candidate pairs form a star graph: one member of each bucket, the hub, is compared with the others, so n
near-duplicates need n - 1 comparisons. A single star would miss members that match each other but not the hub. Buckets
that still span several clusters therefore get more hubs until they are resolved, so no match within a bucket is lost.

A bucket can also be oversized because many dissimilar items share one passage. Its members are re-bucketed by their
rarest shingles (prefix filtering), which is guaranteed to keep every similar pair together while pruning the rest.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.union_find import UnionFind
from panelkit.operators.ordering import top_k
from panelkit.storage import ScratchSpace

# Buckets above about 100,000 rows are hot keys. Capping them is safe: the task count bounds how many can cause skew.
HOT_SAMPLE_SHARE, HOT_SAMPLE_ROWS = 0.001, 100
MAX_HOT_BUCKETS = 1_000_000

CROWDED_BUCKET = 32
TYPICAL_HUBS = 4
MAX_HUBS_PER_PASS = 1_000

SetExtractor = Callable[[Column], Column]


def _explode_bucket_members(
    items: DataFrame, bucket_aggs: Mapping[str, Column], scratch: ScratchSpace
) -> DataFrame:
    """Explode each item's non-empty `buckets` array to one row per `bucket`, and add the per-bucket aggregates.

    A window computes the aggregates in one shuffle. To avoid skew, hot buckets are detected by sampling, aggregated
    separately and broadcast-joined back. Sampling affects only the execution path, not the result.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.explode_outer("buckets")).drop("buckets")

    members = explode_buckets(items)
    window_aggs = {
        name: expr.over(Window.partitionBy("bucket"))
        for name, expr in bucket_aggs.items()
    }
    sampled_counts = (
        explode_buckets(items.sample(HOT_SAMPLE_SHARE, seed=0))
        .groupBy("bucket")
        .count()
    )
    largest_buckets = (
        sampled_counts.where(F.col("count") >= HOT_SAMPLE_ROWS)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_BUCKETS)
    )
    hot_buckets = F.broadcast(scratch.spool(largest_buckets.select("bucket")))
    if hot_buckets.isEmpty():
        return members.withColumns(window_aggs)
    hot_stats = (
        members.join(hot_buckets, "bucket")
        .groupBy("bucket")
        .agg(*(expr.alias(name) for name, expr in bucket_aggs.items()))
    )
    non_hot_members = members.join(hot_buckets, "bucket", "anti").withColumns(
        window_aggs
    )
    return non_hot_members.unionByName(
        members.join(F.broadcast(scratch.spool(hot_stats)), "bucket")
    )


def star_edges(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Given `node`s with arrays of `buckets`, return a (`bucket`, `hub`, `node`) edge for each non-hub member."""
    members = _explode_bucket_members(
        signatures.select("node", "buckets"), {"hub": F.min("node")}, scratch
    )
    return scratch.spool(members.where("node != hub"))


def get_candidate_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct nodes that appear in any candidate pair."""
    return edges.select(F.explode(F.array("hub", "node")).alias("node")).distinct()


def _identity(content: Column) -> Column:
    return content


@dataclass(frozen=True)
class JaccardLinker:
    """Links items whose sets have a Jaccard similarity of at least `percent`."""

    percent: int
    scratch: ScratchSpace

    def groups(
        self, edges: DataFrame, items: DataFrame, extract_set: SetExtractor = _identity
    ) -> DataFrame:
        """Return each non-root `node` with its `root`, the smallest node in its cluster.

        `items` must have a `node` and `content` for every node in `edges`. `extract_set` converts content to a set.
        """
        union_find = UnionFind(edges.sparkSession, self.scratch)
        comparisons = self._compare(
            _distinct_candidate_pairs(edges), items, extract_set
        )
        union_find.union(comparisons.where("similar"))

        # MinHash buckets give no bound on overlap, so set `size` and `reach` to 1 to disable pruning.
        unresolved = self._unsettled(
            edges.selectExpr("bucket", "node", "1 AS size", "1 AS reach"), union_find
        )
        if unresolved.isEmpty():
            return union_find.parents
        unresolved_nodes = unresolved.select("node").distinct().hint("shuffle_hash")
        items = self.scratch.spool(
            items.select("node", "content").join(unresolved_nodes, "node", "semi")
        )
        oversized = unresolved.where(F.col("n_members") > CROWDED_BUCKET)
        if not oversized.isEmpty():
            rebucketed = self._unsettled(
                self._rare_shingle_buckets(oversized, items, extract_set), union_find
            )
            unresolved = unresolved.where(
                F.col("n_members") <= CROWDED_BUCKET
            ).unionByName(rebucketed)

        # Small buckets are resolved in one pass. In large ones, a few representative hubs find most of the matches.
        needs_next_pass = F.col("n_members") > CROWDED_BUCKET
        representatives = top_k(
            unresolved.where(needs_next_pass),
            ["bucket"],
            [F.expr("size / reach"), "node"],
            TYPICAL_HUBS,
            "turn",
        )
        hubs = (
            unresolved.where(~needs_next_pass)
            .where("is_outsider")
            .unionByName(representatives.drop("turn"))
        )
        while not (hubs := self.scratch.spool(hubs)).isEmpty():
            new_pairs = self._spokes(hubs, unresolved).join(
                comparisons, ["low", "high"], "anti"
            )
            new_comparisons = self._compare(new_pairs, items, extract_set)
            union_find.union(new_comparisons.where("similar"))
            if unresolved.where(needs_next_pass).isEmpty():
                break
            comparisons = comparisons.unionByName(new_comparisons)
            unresolved = self._unsettled(
                unresolved.where(needs_next_pass).join(
                    hubs, ["bucket", "node"], "anti"
                ),
                union_find,
            )
            hubs = top_k(
                unresolved.where("is_outsider"),
                ["bucket"],
                ["node"],
                MAX_HUBS_PER_PASS,
                "turn",
            )
            needs_next_pass = F.col("n_outsiders") > MAX_HUBS_PER_PASS
        return union_find.parents

    def _compare(
        self, pairs: DataFrame, items: DataFrame, extract_set: SetExtractor
    ) -> DataFrame:
        """Return `low`, `high` and `similar` using exact Jaccard. Each node's set is built once for all its hubs."""
        pairs = self.scratch.spool(pairs)
        node_sets = items.join(pairs, "node", "semi").select(
            "node", extract_set(F.col("content")).alias("own")
        )
        hub_contents = pairs.join(items.selectExpr("node AS hub", "content"), "hub")
        paired_sets = node_sets.join(hub_contents, "node").withColumn(
            "other", extract_set(F.col("content"))
        )
        overlap = F.size("other") - F.size(F.array_except("other", "own"))
        is_similar = self._is_enough(overlap, F.size("own"), F.size("other"))
        return self.scratch.spool(
            paired_sets.select("low", "high", is_similar.alias("similar"))
        )

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check the Jaccard threshold, 100 * intersection >= percent * union, for sets of the given sizes."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size.cast("long") + other_size
        )

    def _unsettled(self, members: DataFrame, union_find: UnionFind) -> DataFrame:
        """Return the members of buckets that span several clusters. `is_outsider` flags those outside the largest.

        `reach` is an upper bound on a member's overlap with any other member.
        """
        members = self.scratch.spool(
            union_find.find(
                members.select("bucket", "node", "size", "reach"), "node", "root"
            )
        )
        cluster_sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
        bucket_stats = cluster_sizes.groupBy("bucket").agg(
            F.sum("n").alias("n_members"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
            F.max_by("root", "n").alias("main_root"),
        )
        unresolved = members.join(
            self.scratch.spool(bucket_stats.where("n_outsiders > 0")), "bucket"
        )
        return self.scratch.spool(
            unresolved.withColumn("is_outsider", F.col("root") != F.col("main_root"))
        )

    def _rare_shingle_buckets(
        self, members: DataFrame, items: DataFrame, extract_set: SetExtractor
    ) -> DataFrame:
        """Apply prefix filtering: create a bucket for each shingle that could be the rarest one a similar pair shares.

        `reach` counts the item's shingles that are at least as frequent as that one and also occur in other clusters.
        """
        # Each item explodes into hundreds of rows, so the input size underestimates how many partitions are needed.
        n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        member_items = self.scratch.spool(
            items.join(members.select("node", "root").distinct(), "node")
        ).repartition(n_partitions)
        shingle_sets = member_items.select(
            "node", "root", extract_set(F.col("content")).alias("buckets")
        )
        sets_with_size = shingle_sets.withColumn("size", F.size("buckets"))
        bucket_aggs = {
            "n": F.count("*"),
            "least": F.min("size"),
            "first": F.min("node"),
            "last": F.max("node"),
        }
        shingles = _explode_bucket_members(
            sets_with_size,
            bucket_aggs | {"low_root": F.min("root"), "high_root": F.max("root")},
            self.scratch,
        )
        # Shingles from the same passage would generate duplicate pairs, so key the bucket on their min and max node.
        shared_shingles = shingles.where("low_root < high_root").withColumn(
            "bucket", F.xxhash64("first", "last")
        )
        shingle_counts = (
            shared_shingles.repartition("node")
            .groupBy("node", "size", "bucket", "n", "least")
            .count()
        )
        max_overlap = F.sum("count").over(
            Window.partitionBy("node").orderBy(F.desc("n"), "bucket")
        )
        prefixes = shingle_counts.withColumn("reach", max_overlap).where(
            f"100 * reach >= {self.percent}L * size"
        )
        candidates = prefixes.where(
            self._is_enough(F.col("reach"), F.col("size"), F.col("least"))
        )
        return candidates.groupBy("node", "size", "bucket").agg(
            F.max("reach").alias("reach")
        )

    def _spokes(self, hubs: DataFrame, members: DataFrame) -> DataFrame:
        """Pair each hub with the members of its bucket that are in another cluster and could meet the threshold."""
        hubs = hubs.selectExpr(
            "bucket",
            "node AS hub",
            "root AS hub_root",
            "size AS hub_size",
            "reach AS hub_reach",
        )
        can_match = self._is_enough(
            F.least("reach", "hub_reach"), F.col("size"), F.col("hub_size")
        )
        return _distinct_candidate_pairs(
            members.join(hubs, "bucket").where("root != hub_root").where(can_match)
        )


def _distinct_candidate_pairs(edges: DataFrame) -> DataFrame:
    """Deduplicate (`hub`, `node`) pairs regardless of direction, adding the sorted endpoints as `low` and `high`."""
    ordered_pairs = edges.selectExpr(
        "least(hub, node) AS low", "greatest(hub, node) AS high", "hub"
    )
    distinct_pairs = ordered_pairs.groupBy("low", "high").agg(F.min("hub").alias("hub"))
    return distinct_pairs.withColumn("node", F.expr("if(hub = low, high, low)"))
