"""Connected components of link tables: within one task, and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewlens.llm.common import settle
from crewlens.workers import ship_with_tasks


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of nodes ``a[i]`` and ``b[i]``.

    ``labels[i]`` is the smallest node known to be in the group of node ``i``
    and is itself a node, so labels form a forest that points downwards.
    """
    while True:
        roots_a, roots_b = labels[a], labels[b]
        apart = roots_a != roots_b
        if not apart.any():
            return labels
        a, b, roots_a, roots_b = a[apart], b[apart], roots_a[apart], roots_b[apart]
        np.minimum.at(labels, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has two long columns, ``child`` and ``parent``, with
    ``parent < child``.  Returns ``node``, ``component`` for every id that
    has a larger or smaller neighbour, except ids that are their own component.

    Each pass first points all parents of a child at the smallest of them,
    then lets every child skip one generation, until each child has one
    parent that is nobody's child.  The number of passes follows the logarithm
    of the longest chain.  Both sides of the join are plain tables, so a
    parent with very many children is split over tasks by adaptive execution.
    """
    links = settle(links.select("child", "parent").distinct())
    while True:
        smallest = F.min("parent").over(Window.partitionBy("child"))
        stars = settle(
            links.withColumn("least", smallest)
            .select(F.explode(F.array(
                F.struct("child", F.col("least").alias("parent")),
                F.struct(F.col("parent").alias("child"), F.col("least").alias("parent")),
            )).alias("link"))
            .select("link.*").where("parent < child").distinct()
        )
        above = stars.groupBy(F.col("child").alias("parent")).agg(F.min("parent").alias("grandparent"))
        jumped = settle(
            stars.join(settle(above), "parent", "left")
            .select("child", F.coalesce("grandparent", "parent").alias("parent"),
                    F.col("grandparent").isNotNull().alias("moved"))
        )
        links = settle(jumped.select("child", "parent").distinct())
        several = links.groupBy("child").count().where("count > 1")
        if jumped.where("moved").isEmpty() and several.isEmpty():
            return links.select(F.col("child").alias("node"), F.col("parent").alias("component"))


ship_with_tasks(__name__)
