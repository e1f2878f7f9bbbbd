"""Cost-center hierarchy reports.

The master carries a parent code (CCUPAI) per cost center; these reports
resolve it into root paths and roll allocation totals up to every ancestor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.columns import signed_amount
from razao.operators.hierarchy import ancestor_pairs, paths_from_chains, walk_to_root

SCOPE = ["CODEMP"]


def _nodes(cost_centers: DataFrame) -> DataFrame:
    """One row per raw (CODEMP, CODCCU) key with its parent code."""
    return cost_centers.select("CODEMP", "CODCCU", "CCUPAI").distinct()


def cost_center_hierarchy_paths(cost_centers: DataFrame) -> DataFrame:
    """Root, depth, root-to-node path and cycle flag of every cost center."""
    walked = walk_to_root(_nodes(cost_centers), SCOPE, "CODCCU", "CCUPAI")
    return paths_from_chains(walked, SCOPE, "CODCCU")


def cost_center_hierarchy_rollup(cost_centers: DataFrame, allocations: DataFrame) -> DataFrame:
    """Signed allocation totals per cost center: its own and including all descendants.

    Allocations are summed per raw cost-center key first (partial aggregation,
    so a cost center holding a large share of the rows is combined before the
    shuffle); the per-node sums are then spread to every ancestor through the
    (node, ancestor) pairs of the walked hierarchy.
    """
    nodes = _nodes(cost_centers)
    own = allocations.groupBy("CODEMP", "CODCCU").agg(
        F.sum(signed_amount("DEBCRE", "VLRRAT")).alias("_own")
    )
    proprio = nodes.select("CODEMP", "CODCCU").join(own, ["CODEMP", "CODCCU"], "left").select(
        "CODEMP", "CODCCU", F.coalesce("_own", F.lit(0)).cast("decimal(28,2)").alias("PROPRIO")
    )
    pairs = ancestor_pairs(walk_to_root(nodes, SCOPE, "CODCCU", "CCUPAI"), SCOPE, "CODCCU")
    spread = (
        pairs.join(proprio, ["CODEMP", "CODCCU"], "inner")
        .groupBy("CODEMP", F.col("_ancestor").alias("CODCCU"))
        .agg(F.sum("PROPRIO").cast("decimal(38,2)").alias("TOTAL"))
    )
    return proprio.join(spread, ["CODEMP", "CODCCU"], "left").select(
        "CODEMP", "CODCCU", "PROPRIO", F.coalesce("TOTAL", F.lit(0)).cast("decimal(38,2)").alias("TOTAL")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables: a recursive walk up the parents.

HIERARCHY_CTE = """ RECURSIVE
nodes AS (SELECT DISTINCT CODEMP, CODCCU, CCUPAI FROM e044ccu),
par AS (SELECT n.CODEMP, n.CODCCU, p.CODCCU AS PARENT FROM nodes n JOIN nodes p ON p.CODEMP = n.CODEMP AND p.CODCCU = n.CCUPAI),
walk AS (
  SELECT CODEMP, CODCCU, [CODCCU] AS chain FROM nodes
  UNION ALL
  SELECT w.CODEMP, w.CODCCU, list_append(w.chain, p.PARENT)
  FROM walk w JOIN par p ON p.CODEMP = w.CODEMP AND p.CODCCU = w.chain[len(w.chain)]
  WHERE NOT list_contains(w.chain, p.PARENT)
),
chains AS (SELECT CODEMP, CODCCU, arg_max(chain, len(chain)) AS chain FROM walk GROUP BY ALL)"""

COST_CENTER_HIERARCHY_PATHS_SQL = "WITH" + HIERARCHY_CTE + """
SELECT c.CODEMP, c.CODCCU, c.chain[len(c.chain)] AS RAIZ, CAST(len(c.chain) - 1 AS INTEGER) AS PROFUNDIDADE,
  array_to_string(list_reverse(c.chain), '/') AS CAMINHO,
  EXISTS (SELECT 1 FROM par p WHERE p.CODEMP = c.CODEMP AND p.CODCCU = c.chain[len(c.chain)]) AS CICLO
FROM chains c"""

COST_CENTER_HIERARCHY_ROLLUP_SQL = "WITH" + HIERARCHY_CTE + """,
own AS (
  SELECT CODEMP, CODCCU, SUM(CASE WHEN DEBCRE = 'C' THEN VLRRAT WHEN DEBCRE = 'D' THEN -VLRRAT END) AS v
  FROM e640rat GROUP BY ALL
),
proprio AS (
  SELECT n.CODEMP, n.CODCCU, CAST(COALESCE(o.v, 0) AS DECIMAL(28,2)) AS PROPRIO
  FROM (SELECT DISTINCT CODEMP, CODCCU FROM nodes) n LEFT JOIN own o ON o.CODEMP = n.CODEMP AND o.CODCCU = n.CODCCU
),
pairs AS (SELECT DISTINCT CODEMP, CODCCU, unnest(chain) AS anc FROM chains)
SELECT p.CODEMP, p.CODCCU, p.PROPRIO,
  CAST((SELECT COALESCE(SUM(q.PROPRIO), 0) FROM pairs x JOIN proprio q ON q.CODEMP = x.CODEMP AND q.CODCCU = x.CODCCU
        WHERE x.CODEMP = p.CODEMP AND x.anc = p.CODCCU) AS DECIMAL(38,2)) AS TOTAL
FROM proprio p"""
