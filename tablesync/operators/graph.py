"""Graph algorithms over an edge table with ``source`` and ``target`` columns.

Nodes may be of any orderable type; use a struct to separate graphs within one table. Each iteration
is materialized to shared storage, so plans stay small and a lost executor costs one iteration at most.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.checksum import checksum
from tablesync.operators.joins import fan_out, look_up
from tablesync.session import run_concurrently
from tablesync.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, the minimum node in its connected component.

    The minimum nodes themselves are omitted. Uses the alternating large-star and small-star
    algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), whose
    iteration count is roughly logarithmic in the length of the longest chain.
    """
    links = edges.where("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS other"
    )
    previous_metrics = None
    while True:
        links = _small_star(_large_star(links))
        links, metrics = materialize_with_metrics(
            links, checksum=checksum(links.schema)
        )
        if metrics == previous_metrics:
            return links.withColumnRenamed("other", "component")
        previous_metrics = metrics


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable ``source`` and ``target`` pair with its minimum number of ``hops``.

    A node reaches itself only through a cycle. Each iteration extends the frontier of longest paths.
    While its size is at most the edge count, as along chains, it is joined with all known paths,
    which doubles the depth. Around hubs, where that join would explode, it advances by one edge.
    """
    direct_paths = (
        edges.select("source", "target").distinct().withColumn("hops", F.lit(1))
    )
    direct_paths, metrics = materialize_with_metrics(direct_paths, deepest=F.count("*"))
    edge_count = metrics["deepest"]
    paths = direct_paths
    new_paths = direct_paths
    depth = 1
    while metrics["deepest"]:
        extensions, stride = (
            (paths, depth) if metrics["deepest"] <= edge_count else (direct_paths, 1)
        )
        frontier = new_paths.where(F.col("hops") == depth).selectExpr(
            "source", "target AS via"
        )
        extended_paths = (
            fan_out(frontier, extensions.withColumnRenamed("source", "via"), ["via"])
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(paths, ["source", "target"], "left_anti")
        )
        depth += stride
        new_paths, metrics = materialize_with_metrics(
            extended_paths, deepest=F.count_if(F.col("hops") == depth)
        )
        paths = paths.unionByName(new_paths)
    return paths


def count_distinct_members(
    key_groups: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    group: Sequence[str],
    name: str,
    small_group: int = 64,
) -> DataFrame:
    """For each key, count the distinct members across all of its groups.

    ``key_groups`` has distinct (key, group) rows, and ``members`` has distinct (group, ``member``)
    rows. Only small groups are expanded into key-member pairs. Keys with the same large groups form
    an equivalence class, as do members of the same large groups, and only the classes are joined.
    This avoids a near-Cartesian product for groups that cover almost every key and member.
    """
    key_groups = key_groups.select(
        F.struct(*keys).alias("key"), F.struct(*group).alias("group")
    )
    members = members.select("member", F.struct(*group).alias("group"))
    combined = key_groups.unionByName(members, allowMissingColumns=True)
    group_sizes = combined.groupBy("group").agg(
        F.count("key").alias("keys"), F.count("member").alias("size")
    )
    group_sizes = group_sizes.where("keys > 0").select(
        "group", (F.col("size") > small_group).alias("is_large")
    )
    combined = materialize(look_up(combined, group_sizes, ["group"]))

    def assign_classes(side: str) -> DataFrame:
        rows = combined.where(F.isnotnull(side)).select(side, "group", "is_large")
        fingerprint = F.expr(
            "struct(bit_xor(xxhash64(group)), bit_xor(xxhash64(1, group)))"
        )
        classes = (
            rows.where("is_large").groupBy(side).agg(fingerprint.alias(f"{side}_class"))
        )
        return materialize(look_up(rows, classes, [side], "left"))

    sides = run_concurrently(
        combined.sparkSession,
        lambda: assign_classes("key"),
        lambda: assign_classes("member"),
    )
    large_groups = [
        rows.where("is_large").drop("is_large", "key", "member").distinct()
        for rows in sides
    ]
    small_groups = [rows.where("NOT is_large").drop("is_large") for rows in sides]
    class_pairs = materialize(
        fan_out(*large_groups, ["group"]).drop("group").distinct()
    )
    key_member_pairs = fan_out(*small_groups, ["group"]).drop("group").distinct()
    small_only_counts = (
        look_up(key_member_pairs, class_pairs, class_pairs.columns, "left_anti")
        .groupBy("key")
        .count()
    )

    class_sizes = (
        sides[1].groupBy("member_class").agg(F.count_distinct("member").alias("count"))
    )
    key_class_counts = (
        look_up(class_pairs, class_sizes, ["member_class"])
        .groupBy("key_class")
        .sum("count")
    )
    large_group_counts = look_up(
        sides[0].select("key", "key_class").distinct(), key_class_counts, ["key_class"]
    )
    totals = small_only_counts.union(large_group_counts.drop("key_class")).groupBy(
        "key"
    )
    return totals.agg(F.sum("count").alias(name)).select("key.*", name)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = links.groupBy(F.col("node").alias("centre")).agg(
        F.min("other").alias("least")
    )
    return (
        links.withColumnRenamed("other", "centre")
        .transform(look_up, min_neighbours, ["centre"], "left")
        .selectExpr("node", "coalesce(least, centre) AS other")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("node").agg(F.min("other").alias("least"))
    return (
        look_up(links, min_neighbours, ["node"])
        .selectExpr("if(other = least, node, other) AS node", "least AS other")
        .distinct()
    )
