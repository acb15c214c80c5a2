"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.steps import stored

LOT_LINKS = 2_000_000  # links that one task joins up at a time, some 100 MB


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links and the smallest one that it reaches over them."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = place[:len(a)], place[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[u], label[v])
        if (least == label[u]).all() and (least == label[v]).all():
            return nodes, nodes[label]
        np.minimum.at(label, label[u], least)
        np.minimum.at(label, label[v], least)
        while (label[label] != label).any():
            label = label[label]


def connected_components(links: DataFrame, lot_links: int = LOT_LINKS) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (columns ``a`` and ``b``).

    The links are dealt out in lots of bounded size, and each lot is joined up by itself. A node that lies in several lots
    then links their smallest nodes; these links, between ever fewer nodes, are dealt out again until one lot holds them all."""
    edges, levels = stored(links.select("a", "b").where("a <> b")), []

    def join_up(lot: pd.DataFrame) -> pd.DataFrame:
        node, root = smallest_reachable(lot["a"].to_numpy(), lot["b"].to_numpy())
        return pd.DataFrame({"node": node, "component": root})

    while True:
        lots = 1 + edges.count() // lot_links
        joined = edges.groupBy(F.pmod(F.xxhash64("a", "b"), F.lit(lots))).applyInPandas(join_up, "node long, component long")
        labels = stored(joined)
        if lots == 1:
            break
        least = stored(labels.groupBy("node").agg(F.min("component").alias("least")))
        edges = stored(labels.join(least, "node").where("component <> least").select(F.col("component").alias("a"), F.col("least").alias("b")).distinct())
        levels.append(least)
    for least in reversed(levels):
        further = labels.select(F.col("node").alias("least"), "component")
        labels = least.join(further, "least", "left").select("node", F.coalesce("component", "least").alias("component"))
    return labels
