"""Connected components for graphs of any size and shape.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). The number of iterations is logarithmic in the size of the graph,
regardless of its diameter, and each iteration processes fewer edges than the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.operators.joins import lookup
from parcelyard.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_count,
)


@keeps_only_result
def connected_groups(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``group``: its component's representative.

    Nodes may be of any orderable type. Self-loops and edges with a null endpoint are
    ignored.
    """
    mappings = []
    links, edge_count = materialize_and_count(_deduplicate_edges(links))
    while edge_count or not mappings:
        mappings.append(materialize(_assign_supernodes(links, seed=len(mappings))))
        links, edge_count = materialize_and_count(_contract_edges(links, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.select(
            F.col("node").alias("group"), F.col("group").alias("final")
        )
        components = lookup(mapping, final_labels, "group").select(
            "node", F.coalesce("final", "group").alias("group")
        )
    return components


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return links.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _assign_supernodes(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the highest-degree node among itself and its neighbours.

    Ties are broken by a seeded hash, which shortens long paths. A star of any size contracts in
    one iteration.
    """
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("pick"))
        for src, dst in ("ab", "ba")
    ]
    neighbours = links.select(F.inline(F.array(*directed_edges)))
    degrees = neighbours.groupBy("pick").agg(F.count("*").alias("degree"))
    candidates = lookup(neighbours, degrees, "pick", "inner").unionByName(
        degrees.withColumn("node", F.col("pick"))
    )
    priority = F.struct("degree", F.xxhash64(F.lit(seed), "pick"), "pick")
    return candidates.groupBy("node").agg(F.max(priority)["pick"].alias("group"))


def _contract_edges(links: DataFrame, supernodes: DataFrame) -> DataFrame:
    for endpoint in "ab":
        links = lookup(
            links, supernodes.withColumnRenamed("node", endpoint), endpoint, "inner"
        )
        links = links.drop(endpoint).withColumnRenamed("group", endpoint)
    return _deduplicate_edges(links)
