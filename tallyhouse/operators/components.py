"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration replaces every node with the lowest-ranked member of its neighbourhood. Random ranks
shrink any graph, including long chains, by a constant fraction in expectation, so the number of
iterations is logarithmic and the edge list never grows.

Each random ranking is used for two iterations: the first gives a hub the lowest rank in its
neighbourhood, and the second merges all of its spokes at once. The initial iteration ranks by node
ID instead, which contracts any star centred on its smallest node in a single step.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import IterationCheckpointer, materialize

# Up to this many edges, contract in one partition to avoid a shuffle of mostly idle tasks.
FEW_EDGES = 50_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node linked to another by an edge (`a`, `b`).

    `component` is the ID of one node in the component; the choice is arbitrary but deterministic.
    """
    mappings = []
    checkpointer = IterationCheckpointer("edges")
    for iteration in count(1):
        edges_df = checkpointer.advance(_normalize_edges(edges_df))
        edge_count = edges_df.count()
        if mappings and not edge_count:
            break
        if edge_count <= FEW_EDGES:
            edges_df = edges_df.coalesce(1)
        mappings.append(
            materialize(
                _choose_representatives(edges_df, seed=iteration // 2), "merges"
            )
        )
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", mappings[-1]), "b", mappings[-1]
        )

    # Later mappings are smaller, so composing them in reverse joins the large ones only once.
    components_df = mappings.pop()
    while mappings:
        components_df = _relabel_nodes(mappings.pop(), "component", components_df)
    return components_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_df.filter(F.col("a") != F.col("b")).distinct()


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    min_endpoint = F.least(rank_node("a"), rank_node("b")).alias("least")
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint
    )
    return endpoints_df.groupBy("node").agg(F.min("least")["node"].alias("component"))


def _relabel_nodes(rows: DataFrame, name: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        rows, mapping_df.selectExpr(f"node AS {name}", "component AS _to"), name
    )
    return joined_df.withColumn(name, F.coalesce("_to", name)).drop("_to")
