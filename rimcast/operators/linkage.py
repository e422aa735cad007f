"""Connected components of an edge list, computed by randomized contraction.

In each round, every node merges into the node with the lowest hash among itself and its neighbours. This is expected
to remove a constant fraction of the nodes regardless of their ids, so the number of rounds is logarithmic in the size
of the largest component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.runtime import materialize


def find_connected_components(edges: DataFrame, partition_col: str) -> DataFrame:
    """Map each ``node`` in ``one`` or ``other`` to its ``group``, the id of a representative node of its component.

    Each value of ``partition_col`` defines a separate graph. No column may contain nulls.
    """
    return _contract_graph(
        _deduplicate_edges(edges, partition_col), partition_col, seed=0
    )


def _deduplicate_edges(edges: DataFrame, partition_col: str) -> DataFrame:
    return materialize(
        edges.selectExpr(
            partition_col, "least(one, other) AS one", "greatest(one, other) AS other"
        ).distinct()
    )


def _contract_graph(edges: DataFrame, partition_col: str, seed: int) -> DataFrame:
    min_hash_node = (
        f"IF(xxhash64({seed}, one) < xxhash64({seed}, other), one, other) AS lower"
    )
    endpoints = edges.selectExpr(
        partition_col, "explode(array(one, other)) AS node", min_hash_node
    )
    parents = materialize(
        endpoints.groupBy(partition_col, "node").agg(
            F.expr(f"min_by(lower, xxhash64({seed}, lower)) AS group")
        )
    )
    for endpoint in ("one", "other"):
        edges = (
            edges.join(
                parents.toDF(partition_col, endpoint, "group"),
                [partition_col, endpoint],
            )
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    remaining_edges = _deduplicate_edges(edges.filter("one != other"), partition_col)
    if remaining_edges.isEmpty():
        return parents
    roots = _contract_graph(remaining_edges, partition_col, seed + 1).toDF(
        partition_col, "group", "wider"
    )
    return parents.join(roots, [partition_col, "group"], "left").selectExpr(
        partition_col, "node", "coalesce(wider, group) AS group"
    )
