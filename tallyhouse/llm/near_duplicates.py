"""Group near-duplicate documents with MinHash LSH, avoiding all-pairs comparison within buckets.

1. Compute a sketch per text. All texts with identical shingle sets collapse into a single node.
2. Bucket the nodes by band key. Each node is paired only with its bucket's centre, so there are no
   more candidate pairs than members. Candidates are verified against their full shingle sets.
3. This star topology misses members that match each other but not the centre. Members of buckets
   that still span several groups therefore go through one exact `prefix_filter` pass covering all
   bands. It prunes pages that only share a template; the rest are compared in bounded-size tiles.

Only candidate texts are read twice or shuffled. Each step is materialized in the shared scratch
directory, so losing an executor only reruns its tasks for the current step.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.annotations import (
    broadcast_if_small,
    document_key,
    materialize_with_broadcast_hint,
    temp_column_name,
)
from tallyhouse.llm.batches import map_batches, map_values
from tallyhouse.llm.minhash import SKETCH_SCHEMA, JaccardSimilarity
from tallyhouse.llm.prefix_filter import build_prefix_buckets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.session import materialize

# A tile pairs two chunks, so it holds about twice this many shingles.
SHINGLES_PER_CHUNK = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    chunk: int = SHINGLES_PER_CHUNK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum id in the row's connected component of similar texts, including
    the row itself. `kept` is true when it equals the row's own id.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Each
    row is grouped by its own text, even if its id is duplicated, and `component_id` is null only if
    every id in the group is null. Empty input gives empty output, and other columns are ignored.
    """
    component_id = F.coalesce("first", "key")["doc_id"]
    return _assign_groups(docs, similarity, chunk).select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged: one with the group's minimum id."""
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    duplicate_keys = materialize(
        _assign_groups(docs, similarity, SHINGLES_PER_CHUNK)
        .filter(F.col("first").isNotNull())
        .groupBy(
            F.col("key").alias(key_col), (F.col("key") == F.col("first")).alias("stays")
        )
        .count()
        .filter("NOT stays OR count > 1"),
        "surplus",
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(keys.select(key_col)),
            document_key() == F.col(key_col),
            how,
        )

    # Few rows have the same id and text as their group's first row, so deduplicate them separately.
    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy(document_key()).orderBy("doc_id")
    )
    ranked = filter_by_keys(tied_keys, "left_semi").withColumn(
        row_number_col, row_number
    )
    return unique_docs.union(
        ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )


def _assign_groups(
    docs: DataFrame, similarity: JaccardSimilarity, chunk: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and its group's `first` key (null for singletons)."""
    sketch = map_values(similarity.sketches, F.col("text"), SKETCH_SCHEMA).alias(
        "sketch"
    )
    sketches = docs.select(document_key().alias("key"), sketch).select(
        "key", "sketch.*"
    )
    sketches = materialize(sketches, "sketches")
    nodes = materialize(_nodes(sketches), "nodes")
    members = materialize(_find_shared_bucket_members(nodes), "members")
    sets = materialize(
        _build_candidate_shingle_sets(docs, nodes, members, similarity), "sets"
    )

    star_edges = members.selectExpr("centre", "node", "centre AS a", "node AS b")
    groups = materialize_with_broadcast_hint(
        connected_components(_verify_star_edges(star_edges, sets, similarity))
    )
    missed_edges = materialize(
        _find_cross_group_edges(members, groups, sets, similarity, chunk), "links"
    )
    grouped = _merge_groups(
        nodes.selectExpr("digest", "first", "copies", "node AS group"), groups
    )
    if not missed_edges.isEmpty():
        grouped = _merge_groups(
            grouped, materialize_with_broadcast_hint(connected_components(missed_edges))
        )

    grouped = materialize(grouped, "grouped")
    first_by_group = (
        grouped.groupBy("group")
        .agg(F.min("first")["key"].alias("first"), F.sum("copies").alias("size"))
        .filter("size > 1")
    )
    first_by_digest = lookup_join(
        grouped.select("digest", "group"), first_by_group, "group", "inner"
    )
    return lookup_join(
        sketches.drop("bands"), first_by_digest.select("digest", "first"), "digest"
    )


def _nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set.

    Heavily duplicated sets get the lowest node ids because they make good bucket centres.
    """
    nulls_last = F.struct(F.col("key.doc_id").isNull().alias("is_null"), "key")
    frequency_offset = F.shiftleft(F.least("copies", F.lit(127)), 56)
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(nulls_last).alias("first"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id() - frequency_offset)
    )


def _find_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("centre"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return members.join(materialize_with_broadcast_hint(shared_buckets), "bucket")


def _build_candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "first.key", "node"
    )
    return (
        docs.select(document_key().alias("key"), "text")
        .join(materialize_with_broadcast_hint(candidates), "key")
        .dropDuplicates(["node"])
        .select(
            "node",
            map_values(similarity.shingle_sets, F.col("text"), "binary").alias("set"),
        )
    )


def _verify_star_edges(
    star_edges: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the edges (`a`, `b`) whose `centre` and `node` meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["set_a"], batch["set_b"])
            is_similar = [similarity.are_alike(a.as_py(), b.as_py()) for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    candidates = (
        star_edges.filter("a != b").distinct().join(sets.toDF("node", "set_b"), "node")
    )
    set_pairs = candidates.join(sets.toDF("centre", "set_a"), "centre")
    return map_batches(set_pairs, verify_batches, "a long, b long")


def _find_cross_group_edges(
    members: DataFrame,
    groups: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    chunk: int,
) -> DataFrame:
    """Return edges between groups that have similar members in the same bucket."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = similarity.spanning_links(
            tile["set"].combine_chunks(), tile["group"].to_numpy()
        )
        return pa.Table.from_struct_array(
            pa.array(edges, pa.struct({"a": "int64", "b": "int64"}))
        )

    non_centres = members.filter("node != centre AND size > 2").withColumn(
        "group", F.col("node")
    )
    non_centres = _merge_groups(non_centres, groups)
    bucket_flags = non_centres.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    unresolved = non_centres.join(
        materialize_with_broadcast_hint(bucket_flags.filter("is_mixed")),
        "bucket",
        "left_semi",
    )
    nodes = materialize_with_broadcast_hint(
        unresolved.select("node", "group", "n_shingles").distinct()
    )
    if nodes.isEmpty():
        return nodes.selectExpr("node AS a", "group AS b")
    prefix_buckets = materialize(
        build_prefix_buckets(sets.join(nodes, "node"), similarity.percent), "crowds"
    )

    edge_dfs = []
    chunks = materialize_with_broadcast_hint(_plan_bucket_chunks(prefix_buckets, chunk))
    if not chunks.filter("busy_chunks > 1").isEmpty():
        edge_dfs.append(
            materialize(
                _verify_star_edges(
                    _build_bucket_stars(prefix_buckets), sets, similarity
                ),
                "links",
            )
        )
        prefix_buckets = materialize(
            _merge_groups(
                prefix_buckets,
                materialize_with_broadcast_hint(connected_components(*edge_dfs)),
            ),
            "crowds",
        )
        chunks = materialize_with_broadcast_hint(
            _plan_bucket_chunks(prefix_buckets, chunk)
        )
    by_tile = (
        _tiles(prefix_buckets, chunks)
        .join(sets, "node")
        .groupBy("bucket", "low", "high")
    )
    return union_by_name(
        [*edge_dfs, by_tile.applyInArrow(find_tile_edges, "a long, b long")]
    )


def _build_bucket_stars(crowds: DataFrame) -> DataFrame:
    """Pair each member of a prefix bucket with the member that has the fewest shingles.

    Among pages that share a template, the shortest matches every page that any other one matches.
    """
    smallest = F.min(F.struct("n_shingles", "node", "group")).alias("smallest")
    with_centre = lookup_join(crowds, crowds.groupBy("bucket").agg(smallest), "bucket")
    return with_centre.selectExpr(
        "smallest.node AS centre", "node", "smallest.group AS a", "group AS b"
    )


def _plan_bucket_chunks(crowds: DataFrame, chunk: int) -> DataFrame:
    """Return the idle and busy chunk counts of each prefix bucket that can still produce an edge.

    Idle members don't need to be compared with each other. They are the `largest` group or the
    members with `leads` false, whichever has more shingles; all others are busy. A skewed bucket
    with one huge group and a few outliers therefore needs only one pass over that group.
    """
    non_leading_weight = F.when(F.col("leads"), 0).otherwise(F.col("n_shingles"))
    idle_weight = F.greatest("largest.weight", "following")
    return (
        crowds.groupBy("bucket", "group")
        .agg(
            F.sum("n_shingles").alias("weight"),
            F.sum(non_leading_weight).alias("following"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "group")).alias("largest"),
            F.sum("weight").alias("weight"),
            F.sum("following").alias("following"),
        )
        .filter(F.col("weight") > idle_weight)
        .select(
            "bucket",
            F.expr("if(largest.weight >= following, largest.group, NULL) AS largest"),
            F.ceil(idle_weight / chunk).alias("idle_chunks"),
            F.ceil((F.col("weight") - idle_weight) / chunk).alias("busy_chunks"),
        )
    )


def _tiles(crowds: DataFrame, chunks: DataFrame) -> DataFrame:
    """Hash-partition each bucket into its `chunks`, then pair them into (`low`, `high`) tiles."""

    def if_idle(then: Column, otherwise: Column) -> Column:
        return F.when(F.expr("coalesce(group = largest, NOT leads)"), then).otherwise(
            otherwise
        )

    node_hash = F.xxhash64("node")
    num_busy = F.col("busy_chunks")
    num_idle = F.col("idle_chunks")
    chunk_id = if_idle(
        num_busy + F.pmod(node_hash, num_idle), F.pmod(node_hash, num_busy)
    )
    partner_ids = F.sequence(
        F.lit(0).cast("long"), if_idle(num_busy, num_busy + num_idle) - 1
    )
    return (
        crowds.join(chunks, "bucket")
        .withColumn("partner", F.explode(F.array_remove(partner_ids, chunk_id)))
        .withColumns(
            {
                "low": F.least(chunk_id, "partner"),
                "high": F.greatest(chunk_id, "partner"),
            }
        )
        .select("bucket", "low", "high", "node", "group")
    )


def _merge_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    merged = rows.join(components.withColumnRenamed("node", "group"), "group", "left")
    return merged.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )
