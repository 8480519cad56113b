"""An exact Jaccard self-join on word shingles, and the classes of near duplicates it forms.

1. Every set is cut into segments. One that has more subsets all to itself than a partner could
   differ by has no partner, which settles most of a corpus.
2. The others are indexed by their subsets and by every one-deletion neighbour of those.
3. Each is compared with the set that heads most of its index lists. This gathers a crowd of near
   copies into a star, within which no further pair is formed.
4. If many sets are still apart in long lists, as pages from one template are, likely links are
   sought within ever larger blocks of those lists, and the stars that they join are merged.
5. Each set probes the cheapest lists that the pigeonhole principle allows, for sets of other stars.

Hashes only choose candidates; every link is verified on the words. Nothing is capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.llm.batches import (
    Columns,
    to_list_array,
    map_text_batches,
    make_text_udf,
)
from parcelyard.llm.pigeonhole import (
    BAND_UPPER_BOUNDS,
    BandAssignments,
    Segments,
    SimilaritySettings,
)
from parcelyard.llm.shingles import SKETCH_LONGS, ShingleSets, get_exact_shingles
from parcelyard.operators.components import connected_groups
from parcelyard.operators.joins import lookup
from parcelyard.operators.screens import split_by_bloom_filter
from parcelyard.sources.scratch import keeps_only_result, materialize

# monotonically_increasing_id() fits in this many bits for up to four million partitions.
_ROW_NUMBER_BITS = 55
# Block size for the first blocking round. It quadruples in each subsequent round.
INITIAL_BLOCK_SIZE = 128
# Run a blocking round only if the exact search would cost over this many times as much.
_BLOCKING_COST_THRESHOLD = 16


@keeps_only_result
def near_duplicate_classes(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``first_copy_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``first_copy_id`` is
    the smallest id with identical text. Texts that are null or have no words match nothing. Rows
    with a null id are matched as usual but never provide a component's id. Empty input returns no
    rows. Other columns are ignored regardless of name.
    """
    profiles = _profile_documents(documents, similarity)
    texts = _deduplicate_texts(profiles)
    sets = _build_candidate_sets(documents, texts, similarity)
    postings = _build_inverted_index(sets, similarity)
    probes = _allocate_probes(postings, sets, similarity)

    clusters = materialize(
        _verified(_find_hubs(postings), sets, similarity).select("a", "b")
    )
    block_size = INITIAL_BLOCK_SIZE
    set_count = sets.count()
    while (
        _estimate_candidate_pairs(probes, clusters)
        > _BLOCKING_COST_THRESHOLD * block_size * set_count
    ):
        block_pairs = _find_block_neighbours(
            probes, sets, clusters, block_size, similarity
        )
        edges = clusters.union(
            _verified(block_pairs, sets, similarity).select("a", "b")
        )
        clusters, block_size = connected_groups(edges).toDF("a", "b"), 4 * block_size
        postings, probes = (
            _with_cluster_id(df, clusters, "hub", "hub") for df in (postings, probes)
        )
    cross_pairs = _generate_candidate_pairs(
        postings, probes, _get_pruning_features(sets, clusters), similarity
    )
    cross_pairs = _verified(cross_pairs, sets, similarity)
    groups = connected_groups(clusters.unionByName(cross_pairs.select("a", "b")))

    members = groups.join(sets, groups.node == sets.set_id).select(
        "group", "digest", "doc_id"
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    components = lookup(members, component_ids, "group").select(
        "digest", "component_id"
    )
    classes = texts.select("digest", F.col("doc_id").alias("first_copy_id")).join(
        components, "digest", "left"
    )
    return lookup(profiles, classes, "digest").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "first_copy_id", "doc_id").alias("component_id"),
        F.coalesce("first_copy_id", "doc_id").alias("first_copy_id"),
    )


@keeps_only_result
def similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id``, ``other_id`` and ``jaccard``.

    Exact duplicates are represented by their smallest id. A cluster of n near duplicates can yield
    O(n^2) pairs, so prefer ``near_duplicate_classes`` unless the individual pairs are needed.
    """
    sets = _build_candidate_sets(
        documents,
        _deduplicate_texts(_profile_documents(documents, similarity)),
        similarity,
    )
    empty_clusters = sets.select(
        F.col("set_id").alias("a"), F.col("set_id").alias("b")
    ).limit(0)
    postings = _build_inverted_index(sets, similarity)
    probes = _allocate_probes(postings, sets, similarity)
    candidates = _generate_candidate_pairs(
        postings, probes, _get_pruning_features(sets, empty_clusters), similarity
    )
    return _verified(candidates, sets, similarity).select(
        "doc_id", "other_id", "jaccard"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate class, preserving all columns.

    Each text without words forms its own class. Rows with a null id cannot be distinguished by id,
    so one is kept per distinct text. A Bloom filter lets retained rows with a unique id bypass the
    joins, which avoids shuffling their texts.
    """
    classes = near_duplicate_classes(documents, similarity)
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first")
    id_stats = classes.groupBy("doc_id").agg(is_first, F.count("*").alias("rows"))
    flagged_ids = materialize(
        id_stats.filter(~F.col("is_first") | (F.col("rows") > 1))
    ).alias("doubtful")
    repeated_ids = flagged_ids.filter(~F.col("is_first").eqNullSafe(False))
    maybe_flagged, unflagged = split_by_bloom_filter(documents, flagged_ids, "doc_id")
    candidates = maybe_flagged.alias("own")
    same_id = F.col("own.doc_id").eqNullSafe(F.col("doubtful.doc_id"))
    return unflagged.union(candidates.join(flagged_ids, same_id, "left_anti")).union(
        candidates.join(repeated_ids, same_id, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _profile_documents(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute each row's text hashes, shingle set ``size`` and band ``placements``."""

    def profile_batch(texts: list[bytes]) -> Columns:
        sizes = ShingleSets(texts, similarity.width).sizes
        assignments = BandAssignments(sizes, similarity)
        placements = {"band": assignments.bands, "tolerance": assignments.tolerances}
        return {
            "size": sizes,
            "placements": to_list_array(assignments.counts, placements),
        }

    schema = "size long, placements array<struct<band: int, tolerance: long>>"
    return materialize(
        documents.select(
            "doc_id",
            _text_digest().alias("digest"),
            F.xxhash64("text").alias("text_hash"),
            make_text_udf(profile_batch, schema)("text").alias("profile"),
        ).select("doc_id", "digest", "text_hash", "profile.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _deduplicate_texts(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter(F.col("size") > 0)
        .groupBy("digest", "text_hash", "size", "placements")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )


def _with_unique_key_count(owners: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``private`` column counting the keys that are unique to each ``owner``."""
    unique_counts = (
        entries.groupBy("key")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .filter(F.col("owner") == F.col("last"))
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    return owners.join(unique_counts, "owner", "left").fillna({"private": 0})


def _filter_candidate_texts(
    documents: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep texts that share enough segments to have a match, with a bitmask of eligible bands."""

    def compute_segment_keys(
        batch_texts: list[bytes], batch: pa.RecordBatch
    ) -> Columns:
        sets = ShingleSets(batch_texts, similarity.width)
        assignments = BandAssignments(sets.sizes, similarity)
        segments = Segments(sets, assignments.owners, assignments.bands, similarity)
        owners = batch["text_hash"].to_numpy()[assignments.owners] ^ assignments.bands
        return {"key": segments.key.view(np.int64), "owner": owners[segments.placement]}

    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    row_key = F.xxhash64("doc_id", "text_hash").alias("row_key")
    text_bands = texts.select("*", row_key, F.inline("placements")).withColumn(
        "owner", F.col("text_hash").bitwiseXOR(F.col("band"))
    )
    candidates = materialize(
        _with_unique_key_count(
            text_bands,
            map_text_batches(hashed, compute_segment_keys, "key long, owner long"),
        )
        .filter(F.col("private") <= F.col("tolerance"))
        .groupBy("row_key", "digest", "doc_id", "size", "copies")
        .agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands"))
    )
    return (
        lookup(hashed.select(row_key, "text"), candidates, "row_key", "inner")
        .filter(_text_digest() == F.col("digest"))
        .dropDuplicates(["digest"])
    )


def _build_candidate_sets(
    documents: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build the sets to index, with their texts and the bounds used to prune most pairs early.

    Shingles unique to one candidate cannot be part of an intersection, which gives an upper bound
    (``reach``) on the size of a matching set. Sets with fewer unique shingles and more exact copies
    get a smaller ``set_id``, so the hub of a posting list tends to be central to its cluster.
    """

    def compute_shingle_keys(
        batch_texts: list[bytes], batch: pa.RecordBatch
    ) -> Columns:
        sets = ShingleSets(batch_texts, similarity.width)
        return {
            "key": sets.hashes.view(np.int64),
            "owner": batch["owner"].take(sets.owners),
        }

    def summarise_sets(batch_texts: list[bytes]) -> Columns:
        sets = ShingleSets(batch_texts, similarity.width)
        return {
            "sketch": to_list_array(
                [SKETCH_LONGS] * len(batch_texts), sets.sketches().ravel()
            ),
            "segments": similarity.segments(
                np.searchsorted(BAND_UPPER_BOUNDS, sets.sizes)
            ),
        }

    candidates = _filter_candidate_texts(documents, texts, similarity)
    candidates = materialize(
        candidates.withColumn("owner", F.monotonically_increasing_id())
    )
    entries = map_text_batches(
        candidates.select("owner", "text"), compute_shingle_keys, "key long, owner long"
    )

    size = F.col("size")
    unique_count = F.col("private")
    percent = similarity.percent
    outlier_score = (
        8 * F.ceil(31 * unique_count / size)
        + 7
        - F.least(F.floor(F.log2("copies")), F.lit(7))
    )
    return materialize(
        _with_unique_key_count(candidates, entries)
        .withColumn(
            "reach", F.floor((size - unique_count) * (100 + percent) / percent) - size
        )
        .filter(100 * F.col("reach") >= percent * size)
        .withColumn(
            "set_id", F.shiftleft(outlier_score, _ROW_NUMBER_BITS) + F.col("owner")
        )
        .withColumn(
            "outline",
            make_text_udf(summarise_sets, "sketch array<long>, segments long")("text"),
        )
        .select(
            "set_id", "doc_id", "digest", "size", "reach", "bands", "outline.*", "text"
        )
    )


def _build_inverted_index(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Build the postings for each ``key``: a ``whole`` segment or a one-deletion neighbour.

    ``segment`` is the segment number the set may probe from, or -1 if the set cannot be the smaller
    side of a pair in this band. Each posting also carries its list's whole and one-deletion counts,
    and its ``hub`` (the smallest ``set_id``). Lists that cannot produce a pair are dropped.
    """

    def build_postings(batch_texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets(batch_texts, similarity.width)
        assignments = BandAssignments(shingle_sets.sizes, similarity)
        is_eligible = (
            batch["bands"].to_numpy()[assignments.owners] >> assignments.bands & 1
        ).astype(bool)
        owners = assignments.owners[is_eligible]
        can_probe = (
            assignments.at_home[is_eligible]
            & (batch["reach"].to_numpy() >= shingle_sets.sizes)[owners]
        )

        segments = Segments(
            shingle_sets, owners, assignments.bands[is_eligible], similarity
        )
        deletion_segments, deletion_keys = segments.deletions()
        segment_idx = np.concatenate([np.arange(len(segments.key)), deletion_segments])
        assignment_idx = segments.placement[segment_idx]
        return {
            "key": np.concatenate([segments.key, deletion_keys]).view(np.int64),
            "set_id": batch["set_id"].take(owners[assignment_idx]),
            "whole": np.arange(len(segment_idx)) < len(segments.key),
            "segment": np.where(
                can_probe[assignment_idx], segments.number[segment_idx], -1
            ),
        }

    schema = "key long, set_id long, whole boolean, segment long"
    entries = map_text_batches(
        sets.select("set_id", "reach", "bands", "text"), build_postings, schema
    )
    shared_keys = (
        entries.groupBy("key")
        .agg(
            F.count_if("whole").alias("n_whole"),
            F.count_if(~F.col("whole")).alias("n_shortened"),
            F.min("set_id").alias("hub"),
        )
        .filter((F.col("n_whole") > 0) & (F.col("n_whole") + F.col("n_shortened") > 1))
    )
    return materialize(lookup(entries, materialize(shared_keys), "key", "inner"))


def _find_hubs(postings: DataFrame) -> DataFrame:
    """Pair each set ``a`` with its posting lists' most frequent hub ``b``, excluding self-pairs."""
    return (
        postings.filter("whole")
        .groupBy(F.col("set_id").alias("a"))
        .agg(F.mode("hub", deterministic=True).alias("b"))
        .filter(F.col("a") != F.col("b"))
    )


def _with_cluster_id(
    df: DataFrame, clusters: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add the cluster id of the set in ``id_col``, defaulting to the set's own id."""
    joined = lookup(df, clusters.toDF(id_col, "star_id"), id_col)
    return joined.withColumn(output_col, F.coalesce("star_id", id_col)).drop("star_id")


def _get_pruning_features(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each ``set_id`` with a ``set`` struct of the fields used to prune candidate pairs."""
    features = F.struct("set_id", "size", "reach", "sketch", "star").alias("set")
    return _with_cluster_id(sets, clusters, "set_id", "star").select("set_id", features)


def _estimate_candidate_pairs(probes: DataFrame, clusters: DataFrame) -> float:
    """Sum the posting list lengths over all probes whose hub belongs to another cluster."""
    cross_probes = _with_cluster_id(probes, clusters, "set_id", "star").filter(
        F.col("star") != F.col("hub")
    )
    return cross_probes.select(F.sum(F.col("length").cast("double"))).first()[0] or 0


def _find_block_neighbours(
    probes: DataFrame,
    sets: DataFrame,
    clusters: DataFrame,
    block_size: int,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Find a few likely matches ``(a, b)`` per cluster within small blocks of long posting lists.

    Each set samples one of its lists in each of two MinHash draws, so similar sets tend to pick the
    same list. It is then hashed to a block within that list.
    """
    key_hash = F.xxhash64("key", "draw", F.lit(block_size))
    sampled = (
        probes.filter(F.col("whole") & (F.col("length") > block_size))
        .withColumn("draw", F.explode(F.lit([0, 1])))
        .groupBy("set_id", "draw")
        .agg(F.min(key_hash).alias("lot"))
    )
    block_counts = sampled.groupBy("lot").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    members = materialize(
        lookup(sampled, block_counts, "lot")
        .join(_get_pruning_features(sets, clusters), "set_id")
        .select(
            "lot",
            "draw",
            F.pmod(F.xxhash64("set_id", "lot"), "blocks").alias("block"),
            "set",
        )
    )
    left, right = F.col("set"), F.col("other")
    distance_window = Window.partitionBy("star", "draw").orderBy(
        "differences", F.xxhash64("a", "b")
    )
    return (
        members.join(
            members.withColumnRenamed("set", "other"), ["lot", "draw", "block"]
        )
        .filter((left.star != right.star) & _may_be_similar(left, right, similarity))
        .withColumns(
            {
                "a": left.set_id,
                "b": right.set_id,
                "differences": _difference_lower_bound(left, right),
            }
        )
        .select("a", "b", "differences", "draw", "set.star")
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= 2)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _generate_candidate_pairs(
    postings: DataFrame,
    probes: DataFrame,
    features: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Generate cross-cluster pairs ``(a, b)`` where the smaller set's probes hit the larger set.

    A set in the cluster of a list's ``hub`` joins only to postings from outside that cluster, so
    the join never enumerates the pairs within it.
    """
    postings, probes = (
        df.join(features, "set_id").withColumn(
            "inside", F.col("set.star") == F.col("hub")
        )
        for df in (postings, probes)
    )
    probes = probes.select("key", "whole", "inside", F.col("set").alias("small"))
    probe_sides = F.when(F.col("inside"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    exploded_postings = postings.select(
        "key",
        "whole",
        F.explode(probe_sides).alias("inside"),
        F.col("set").alias("large"),
    )
    small, large = F.col("small"), F.col("large")
    is_ordered = F.array(small["size"], small.set_id) < F.array(
        large["size"], large.set_id
    )
    return (
        probes.join(exploded_postings, ["key", "whole", "inside"])
        .filter(
            (small.star != large.star)
            & is_ordered
            & _may_be_similar(small, large, similarity)
        )
        .select(small.set_id.alias("a"), large.set_id.alias("b"))
        .distinct()
    )


def _allocate_probes(
    postings: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Select the posting lists each set must probe, using list length as the cost.

    Each segment offers two probe steps. Step 1 finds sets with an identical segment, proving that
    all others differ there by at least one shingle. Step 2 finds sets within one deletion, raising
    that bound to two. A set needs ``tolerance + 1`` steps, so the most expensive extras are skipped.
    """
    is_whole = F.col("whole")
    percent = similarity.percent

    def make_probe(step: int, targets_whole: Column, length: Column) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            targets_whole.alias("whole"),
            length.alias("length"),
        )

    probe_steps = F.array(
        make_probe(1, F.lit(True), F.when(is_whole, F.col("n_whole") - 1)),
        make_probe(
            2,
            ~is_whole,
            F.when(is_whole, F.col("n_shortened")).otherwise(F.col("n_whole")),
        ),
    )
    tolerance = F.floor(
        (F.col("size") + F.col("reach")) * (100 - percent) / (100 + percent)
    )
    spare_steps = (2 * F.col("segments") - (tolerance + 1)).alias("spare_steps")
    cumulative_window = Window.partitionBy("set_id", "segment").orderBy("step")
    cost_desc_window = Window.partitionBy("set_id").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    return materialize(
        postings.filter(F.col("segment") >= 0)
        .join(sets.select("set_id", spare_steps), "set_id")
        .select("key", "set_id", "segment", "hub", "spare_steps", F.inline(probe_steps))
        .filter(F.col("length").isNotNull())
        .withColumn("cost", F.sum("length").over(cumulative_window))
        .withColumn("rank", F.dense_rank().over(cost_desc_window))
        .filter(F.col("rank") > F.col("spare_steps"))
        .filter(F.col("length") > 0)
        .select("key", "whole", "set_id", "hub", "length")
    )


def _difference_lower_bound(this: Column, other: Column) -> Column:
    """Return the sketches' Hamming distance, a lower bound on the sets' symmetric difference."""
    xors = (this.sketch[i].bitwiseXOR(other.sketch[i]) for i in range(SKETCH_LONGS))
    return sum(map(F.bit_count, xors))


def _may_be_similar(
    this: Column, other: Column, similarity: SimilaritySettings
) -> Column:
    """Return false only if the size bounds or sketches prove that two sets cannot match."""
    min_difference = _difference_lower_bound(this, other)
    percent = similarity.percent
    return (
        (this["size"] <= other.reach)
        & (other["size"] <= this.reach)
        & (
            min_difference * (100 + percent)
            <= (this["size"] + other["size"]) * (100 - percent)
        )
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep pairs ``(a, b)`` that meet the threshold; add ``doc_id``, ``other_id``, ``jaccard``."""

    def count_overlap(left_texts: list[bytes], right_texts: pa.Array) -> Columns:
        intersection_sizes, union_sizes = [], []
        for pair in zip(left_texts, right_texts.cast(pa.large_binary()).to_pylist()):
            left, right = (get_exact_shingles(text, similarity.width) for text in pair)
            intersection_sizes.append(len(left & right))
            union_sizes.append(len(left) + len(right) - intersection_sizes[-1])
        return {"shared": intersection_sizes, "united": union_sizes}

    details = F.struct("doc_id", "size", "reach", "sketch", "text")
    for join_key, side in (("a", "one"), ("b", "other")):
        pairs = lookup(
            pairs,
            sets.select(F.col("set_id").alias(join_key), details.alias(side)),
            join_key,
        )
    overlap_udf = make_text_udf(count_overlap, "shared long, united long")
    counts = F.col("counts")
    id_cols = ("one.doc_id", "other.doc_id")
    return (
        pairs.filter(_may_be_similar(F.col("one"), F.col("other"), similarity))
        .withColumn("counts", overlap_udf("one.text", "other.text"))
        .filter(100 * counts.shared >= similarity.percent * counts.united)
        .select(
            "a",
            "b",
            F.least(*id_cols).alias("doc_id"),
            F.greatest(*id_cols).alias("other_id"),
            (counts.shared / counts.united).alias("jaccard"),
        )
    )
