"""Parent-pointer hierarchies: walk every node up to its root.

Each step is one join of the still-walking nodes with the parent table, so
the number of steps is the depth of the deepest chain (cost centers have four
levels) and every step runs distributed. The visited codes travel with each
node as an array, which both detects cycles and yields the path. Every step's
result is written to the shared folder so lineage stays one step long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.operators.keys import pin


def walk_to_root(
    nodes: DataFrame,
    scope: Sequence[str],
    node: str,
    parent: str,
) -> DataFrame:
    """Follow parents from every node until a root or a repeated node.

    ``nodes`` holds one row per node with its ``parent`` code; a node's parent
    is the node of the same ``scope`` whose ``node`` equals that code exactly.
    When the parent is NULL or names no node, the node is a root.

    Returns ``scope``, ``node`` and ``_chain``: the codes visited, starting at
    the node itself and ending at the last node reached, plus ``_cycle``, true
    when the walk stopped because the next parent was already on the chain.
    """
    scope = list(scope)
    links = nodes.select(*scope, F.col(node).alias("_from"), F.col(parent).alias("_to"))
    known = nodes.select(*scope, F.col(node).alias("_to")).distinct()
    # Parent pointers that land on an existing node; the rest mark roots.
    edges = links.join(known, scope + ["_to"], "left_semi")

    e = edges.select(*[F.col(c).alias(f"_e_{c}") for c in scope], "_from", "_to")
    active = nodes.select(*scope, F.col(node), F.array(F.col(node)).alias("_chain"))
    finished: list[DataFrame] = []
    while True:  # each step lengthens every open chain by a node it doesn't hold yet
        cond = F.element_at(F.col("_chain"), -1) == F.col("_from")
        for c in scope:
            cond = cond & (F.col(c) == F.col(f"_e_{c}"))
        nxt = F.col("_to")
        repeat = F.coalesce(F.array_contains(F.col("_chain"), nxt), F.lit(False))
        stepped = pin(
            active.join(e, cond, "left").select(
                *scope, node,
                F.when(nxt.isNotNull() & ~repeat, F.concat(F.col("_chain"), F.array(nxt)))
                .otherwise(F.col("_chain")).alias("_chain"),
                (nxt.isNotNull() & repeat).alias("_cycle"),
                (nxt.isNull() | repeat).alias("_done"),
            ),
            "hierarchy-step",
        )
        finished.append(stepped.where(F.col("_done")).drop("_done"))
        active = stepped.where(~F.col("_done")).drop("_cycle", "_done")
        if active.isEmpty():
            break
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out.select(*scope, node, "_chain", "_cycle")


def paths_from_chains(walked: DataFrame, scope: Sequence[str], node: str, separator: str = "/") -> DataFrame:
    """Root, depth, root-to-node path text and cycle flag from ``walk_to_root`` output."""
    chain = F.col("_chain")
    return walked.select(
        *scope, node,
        F.element_at(chain, -1).alias("RAIZ"),
        (F.size(chain) - 1).alias("PROFUNDIDADE"),
        F.array_join(F.reverse(chain), separator).alias("CAMINHO"),
        F.col("_cycle").alias("CICLO"),
    )


def ancestor_pairs(walked: DataFrame, scope: Sequence[str], node: str) -> DataFrame:
    """(scope, node, ancestor) for every node and each distinct node on its chain, itself included.

    The pairs number the sum of chain lengths (nodes times depth), not the
    square of the node count.
    """
    return walked.select(*scope, node, F.explode(F.array_distinct("_chain")).alias("_ancestor"))
