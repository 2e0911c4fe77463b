"""Graph jobs on zones: weighted PageRank of trip flows and land-area components.

Both are iterative DataFrame jobs over tables bounded by the number of zones
and zone pairs, never by trips. Each round is a join and a grouped aggregate;
the current vector is checkpointed to the session's reliable checkpoint
folder every few rounds (every round for components), so lineage stays short
and a lost executor never forces a replay from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.operators.zones import feature_edges


def flow_graph(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and weighted edges from trip ends with both zones known.

    Nodes are zones seen at either end; edge ``(src, dst, w)`` counts trips
    from ``src`` to ``dst`` with ``src != dst``.
    """
    both = ends.where(F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull())
    pairs = both.groupBy(F.col("pu_zone").alias("src"), F.col("do_zone").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )
    nodes = (
        pairs.select(F.col("src").alias("zone_id"))
        .union(pairs.select(F.col("dst").alias("zone_id")))
        .distinct()
    )
    edges = pairs.where(F.col("src") != F.col("dst"))
    return nodes, edges


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 400,
    check_every: int = 5,
) -> DataFrame:
    """Weighted PageRank: ``zone_id, score`` with scores summing to 1.

    A node passes ``damping`` of its score to its targets in proportion to
    edge weight; a node without outgoing edges spreads it evenly over all
    nodes. That spread is uniform, like the teleport term, so the stationary
    vector is proportional to the one obtained without it: rounds iterate
    ``y = (1 - d) / n + d * inflow(y)`` and the result is ``y`` divided by its
    sum. Rounds need no per-round scalar, so ``check_every`` of them are
    planned together, then checkpointed and compared with the previous
    checkpoint; they stop when the L1 change is below ``tol``.
    """
    # The inputs carry the whole trip pipeline in their plans; checkpoint them
    # once so every round plans over small stored tables.
    nodes = nodes.select("zone_id").checkpoint(eager=True)
    edges = edges.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    probs = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint(eager=True)
    )
    rank = nodes.select("zone_id", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    last_check = rank
    for r in range(1, max_rounds + 1):
        flow = (
            rank.join(probs, rank.zone_id == probs.src)
            .groupBy(F.col("dst").alias("zone_id"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        rank = nodes.join(flow, "zone_id", "left").select(
            "zone_id",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"),
        )
        if r % check_every == 0 or r == max_rounds:
            rank = rank.checkpoint(eager=True)
            delta = (
                rank.alias("a")
                .join(last_check.alias("b"), "zone_id")
                .select(F.sum(F.abs(F.col("a.score") - F.col("b.score"))))
                .first()[0]
            )
            last_check = rank
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"the scores still changed by more than {tol} after {max_rounds} rounds")
    total = rank.select(F.sum("score")).first()[0]
    return rank.select("zone_id", (F.col("score") / F.lit(total)).alias("score"))


def shared_segments(features: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of location ids whose rings share a segment, ``a`` the smallest id on it.

    Segments are compared exactly with their ends put in a fixed order, so a
    segment matches in either direction. Each segment links every id on it to
    its smallest id (a star, not all pairs), which keeps the same components.
    """
    e = feature_edges(features).where(
        F.col("location_id").isNotNull() & ~((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2")))
    )
    first = (F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") < F.col("y2")))
    seg = e.select(
        "location_id",
        F.when(first, F.col("x1")).otherwise(F.col("x2")).alias("ax"),
        F.when(first, F.col("y1")).otherwise(F.col("y2")).alias("ay"),
        F.when(first, F.col("x2")).otherwise(F.col("x1")).alias("bx"),
        F.when(first, F.col("y2")).otherwise(F.col("y1")).alias("by"),
    )
    keys = ["ax", "ay", "bx", "by"]
    root = seg.groupBy(*keys).agg(F.min("location_id").alias("a"))
    return (
        seg.join(root, keys)
        .where(F.col("location_id") != F.col("a"))
        .select("a", F.col("location_id").alias("b"))
        .distinct()
    )


def connected_components(nodes: DataFrame, links: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``node, component``: the smallest node id reachable through ``links`` (``a``, ``b``).

    Min-label propagation with shortcutting: each round every node takes the
    smallest label among itself and its neighbours, then the label of that
    label, until no label changes. A round reads the previous labels more
    than once, so they are checkpointed every round to keep the plan small.
    """
    und = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = und.checkpoint(eager=True)
    label = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        from_nbrs = (
            und.join(label.withColumnRenamed("node", "b").withColumnRenamed("label", "nl"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("nl").alias("nl"))
        )
        hop = label.join(from_nbrs, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        # Shortcut: jump to the label of the label, which shortens long chains.
        jumped = (
            hop.alias("h")
            .join(hop.alias("t"), F.col("h.label") == F.col("t.node"), "left")
            .select(F.col("h.node").alias("node"), F.least(F.col("h.label"), F.coalesce(F.col("t.label"), F.col("h.label"))).alias("label"))
            .checkpoint(eager=True)
        )
        changed = jumped.alias("n").join(label.alias("o"), "node").where(F.col("n.label") != F.col("o.label")).count()
        label = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still changed after {max_rounds} rounds")
    return label.withColumnRenamed("label", "component")


def zone_adjacency_components(features: DataFrame) -> DataFrame:
    """``location_id, component, size`` for the location ids of MultiPolygon features."""
    nodes = features.where(F.col("location_id").isNotNull()).select(F.col("location_id").alias("node")).distinct()
    comp = connected_components(nodes, shared_segments(features))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").cast("int").alias("location_id"), F.col("component").cast("int"), "size"
    )
