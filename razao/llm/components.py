"""Connected components of a graph of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.operators.keys import pin


def spanning_links(n: int, pairs) -> tuple[np.ndarray, np.ndarray]:
    """Connect between n numbered rows what the given links connect, with fewer than n links.

    ``pairs`` yields arrays (a, b) of linked rows, so that a dense group's links are
    never held together. Each row that isn't the first of its group is linked to the first.
    """
    label = np.arange(n)
    for a, b in pairs:
        while len(a := a[apart := label[a] != label[b]]):
            b = b[apart]
            x, y = label[a], label[b]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label != label[label]).any():
                label = label[label]
    rows = np.flatnonzero(label != np.arange(n))
    return rows, label[rows]


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for every id that has a link.

    ``links`` holds pairs of bigint ids ``a`` and ``b`` in any order. In turn, every
    id hands its smallest neighbour to its larger neighbours and to its smaller ones,
    until each component is a star around its smallest id. The number of rounds grows
    with the logarithm of the graph's size. Each round's links are written to the
    shared folder. A join's smaller side is read from there too, which lets Spark
    split the links of an id with very many neighbours.
    """

    def smallest(links: DataFrame) -> DataFrame:
        return pin(links.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("least")), "least")

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    pair = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = pin(links.where("a <> b").select(*pair).distinct(), "links")
    before, now = None, state(links)
    while now != before and now[0]:
        handed = links.join(smallest(links), F.col("low") == F.col("id"), "left")
        links = pin(handed.select("high", F.coalesce("least", "low").alias("low")).distinct(), "links")
        handed = links.join(smallest(links), F.col("high") == F.col("id"))
        ends = F.explode(F.array("high", "low")).alias("high")
        links = pin(handed.select(ends, F.col("least").alias("low")).where("high <> low").distinct(), "links")
        before, now = now, state(links)
    members = links.select(F.col("high").alias("id"), F.col("low").alias("component"))
    roots = links.select("low").distinct().select(F.col("low").alias("id"), F.col("low").alias("component"))
    return members.unionByName(roots)
