"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.skew import Lookup
from hireledger.session import materialize

# The graph shrinks on every pass, so the partition count scales with the remaining edges.
_EDGES_PER_TASK = 1_000_000


def _contraction_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    neighbours_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lower",
    )
    return neighbours_df.groupBy("node").agg(
        F.expr(f"min_by(lower, xxhash64(lower, {seed})) AS component")
    )


def _contract_edges(edges_df: DataFrame, labels: Lookup) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    source_labelled_df = labels.join(
        edges_df.selectExpr("a AS node", "b AS other"), spread="other"
    )
    labelled_df = labels.join(
        source_labelled_df.selectExpr(
            "other AS node", "node AS other", "component AS a"
        ),
        "other",
    )
    remaining_df = labelled_df.filter("a != component")
    return remaining_df.selectExpr(
        "least(a, component) AS a", "greatest(a, component) AS b"
    ).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the bigint edges ``a, b``.

    A component is identified by one of its nodes. Each pass shrinks the graph by a constant factor
    in expectation, so long chains and hubs take a logarithmic number of ever cheaper passes.
    """
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    labels_by_pass: list[Lookup] = []
    edges_df = materialize(edges_df.select("a", "b").distinct())
    while n_edges := edges_df.count():
        n_partitions = max(parallelism, n_edges // _EDGES_PER_TASK)
        edges_df = edges_df.coalesce(n_partitions)
        labels_df = materialize(
            _contraction_labels(edges_df, seed=len(labels_by_pass)).coalesce(
                n_partitions
            )
        )
        labels_by_pass.append(Lookup(labels_df, ["node"], size=2 * n_edges))
        edges_df = materialize(
            _contract_edges(edges_df, labels_by_pass[-1]).coalesce(n_partitions)
        )

    if not labels_by_pass:
        return edges_df.selectExpr("a AS node", "b AS component")
    resolved_labels = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        members_df = pass_labels.table.selectExpr("node AS member", "component AS node")
        joined_df = resolved_labels.join(members_df, spread="member", how="left")
        labels_df = joined_df.selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
        resolved_labels = Lookup(materialize(labels_df), ["node"], pass_labels.size)
    return resolved_labels.table
