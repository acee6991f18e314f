"""Iterative graph algorithms. Iterations are checkpointed to shared storage, so losing an executor costs one step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import lookup
from spendloom.operators.unions import union_by_name
from spendloom.sources.workspace import materialize, materialize_if_large

STEPS_PER_CHECKPOINT = 4


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Follow ``successor`` from each ``node`` to the end of its chain, and return ``node, final, hops``.

    The input has one row per node. A chain ends at a node that has a null successor or no row. If a node leads into
    a cycle, ``final`` is the smallest node in the cycle and ``hops`` is null.

    Pointer jumping doubles each node's traversed path per iteration, so a chain of n steps takes log n iterations.
    Each node also tracks the smallest node on its path. A cycle is detected when the next segment has the same minimum.
    """
    node, next_state = F.col("node"), F.col("ahead")
    initial_state = successors.select(
        "node",
        F.coalesce("successor", node).alias("final"),
        F.col("successor").isNotNull().cast("bigint").alias("hops"),
        node.alias("smallest"),
        F.col("successor").isNull().alias("settled"),
    )
    state = materialize_if_large(initial_state)
    resolved = []
    while True:
        unresolved = state.filter(~F.col("settled"))
        if unresolved.isEmpty():
            return union_by_name([*resolved, state]).select("node", "final", "hops")
        state_lookup = union_by_name([*resolved, state]).select(
            node.alias("final"),
            F.struct("final", "hops", "smallest", "settled").alias("ahead"),
        )
        resolved.append(state.filter("settled"))
        at_end = next_state.isNull()
        in_cycle = ~next_state["settled"] & (
            next_state["smallest"] == F.col("smallest")
        )
        state = materialize(
            lookup(unresolved, state_lookup, ["final"]).select(
                "node",
                F.when(in_cycle, F.col("smallest"))
                .otherwise(F.coalesce(next_state["final"], "final"))
                .alias("final"),
                F.when(at_end, F.col("hops"))
                .when(~in_cycle, F.col("hops") + next_state["hops"])
                .alias("hops"),
                F.least("smallest", next_state["smallest"]).alias("smallest"),
                (at_end | in_cycle | next_state["settled"]).alias("settled"),
            )
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``source, target`` edge list with its ``component``, identified by a member node.

    Each iteration contracts every node into itself or a neighbour and rewrites the edges, roughly halving the graph
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each edge proposes one endpoint as
    a representative, and each node picks the highest-priority candidate among its edges. Endpoints with a higher degree
    in the previous iteration take priority, with ties broken by hash, so a hub absorbs all its neighbours at once. In
    the first iteration, edges propose their targets.
    """

    def build_candidate(endpoint: str, priority: Column, seed: int) -> Column:
        return F.struct(
            priority.alias("strength"),
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )

    edges = materialize_if_large(edges.select("source", "target")).withColumn(
        "nominee", build_candidate("target", F.lit(0), 0)
    )
    mappings = []
    while True:
        endpoints = edges.select(
            F.explode(F.array("source", "target")).alias("node"), "nominee"
        )
        representative = F.max("nominee")["node"].alias("component")
        mapping = materialize_if_large(
            endpoints.groupBy("node").agg(representative, F.count("*").alias("links"))
        )
        mappings.append(mapping.select("node", "component"))
        for endpoint, new_endpoint in (("source", "a"), ("target", "b")):
            edges = lookup(
                edges,
                mapping.toDF(endpoint, new_endpoint, f"{new_endpoint}_links"),
                [endpoint],
                "inner",
            )
        candidate = F.greatest(
            *(
                build_candidate(
                    endpoint, F.floor(F.log2(f"{endpoint}_links")), len(mappings)
                )
                for endpoint in ("a", "b")
            )
        )
        edges = materialize(
            edges.filter(F.col("a") != F.col("b"))
            .groupBy(
                F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target")
            )
            .agg(F.max(candidate).alias("nominee"))
        )
        if edges.isEmpty():
            return _propagate_labels(mappings)


def _propagate_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration component mappings, from the final contracted graph back to the original."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        relabelled = lookup(mapping, labels.toDF("component", "label"), ["component"])
        labels = relabelled.select(
            "node", F.coalesce("label", "component").alias("component")
        )
    return labels


def page_rank(
    sources: DataFrame,
    targets: DataFrame,
    node_col: str,
    group_col: str,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute a PageRank ``score`` for each node with an edge, normalized to a mean of 1.

    Each group connects all its sources to all its targets. The edges are never materialized: source contributions are
    summed per group, and every target receives that sum. Dangling nodes distribute their score uniformly.

    Scores are proportional to the solution of x = 1 + damping * received(x). If a batch of steps changes no score by
    more than e times the score that the same batch produces from zero, every node is within relative error e of that
    solution. This bound is the convergence criterion, so every score is within ``tolerance`` of its exact value.
    """
    group_sizes = targets.groupBy(group_col).agg(F.count("*").alias("links"))
    sources = materialize(
        lookup(sources.select(group_col, node_col), group_sizes, [group_col], "inner")
    )
    targets = materialize(
        lookup(
            targets.select(group_col, node_col),
            sources.select(group_col).distinct(),
            [group_col],
            "left_semi",
        )
    )
    nodes = materialize(
        union_by_name([sources, targets])
        .groupBy(node_col)
        .agg(F.sum("links").alias("out_links"))
    )
    source_degrees = materialize(
        lookup(sources.drop("links"), nodes, [node_col], "inner")
    )

    def run_iterations(state: DataFrame, steps: int) -> DataFrame:
        """Update ``score`` by running ``steps`` iterations, keeping its previous value in ``start``."""
        contributions = state.select(node_col, (F.col("score") - 1).alias("received"))
        score = 1 + F.zeroifnull("received")
        for _ in range(steps):
            outgoing = lookup(source_degrees, contributions, [node_col])
            group_totals = outgoing.groupBy(group_col).agg(
                F.sum(score / F.col("out_links")).alias("pot")
            )
            incoming = lookup(targets, group_totals, [group_col], "inner")
            contributions = incoming.groupBy(node_col).agg(
                (damping * F.sum("pot")).alias("received")
            )
        updated = state.join(contributions, node_col, "left").withColumns(
            {"start": F.col("score"), "score": score}
        )
        return materialize(updated.drop("received"))

    state = run_iterations(
        nodes.withColumn("score", F.lit(1.0)), STEPS_PER_CHECKPOINT - 1
    )
    state = state.withColumns({"from_zero": F.col("score"), "start": F.lit(0.0)})
    while True:
        max_delta, mean, dangling_mass = state.agg(
            F.max(F.abs(F.col("score") - F.col("start")) / F.col("from_zero")),
            F.avg("score"),
            F.avg(F.when(F.col("out_links").isNull(), F.col("score")).otherwise(0)),
        ).first()
        if max_delta is None or max_delta <= tolerance / (2 + tolerance):
            return state.select(node_col, (F.col("score") / F.lit(mean)).alias("score"))
        # The total score converges slowest, but its limit is known, so rescaling to it saves most of the iterations.
        rescaled = state.withColumn(
            "score", F.col("score") / ((1 - damping) * mean + damping * dangling_mass)
        )
        state = run_iterations(rescaled, STEPS_PER_CHECKPOINT)
