"""Near-duplicate clustering with circulant MinHash, LSH banding and exact Jaccard verification.

Only connectivity matters, so the algorithm avoids enumerating all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated before banding, keeping the smallest ID.
2. Each remaining document is verified against one pivot: the smallest member of several of its buckets. This connects
   a near-duplicate cluster of any size with one comparison per member.
3. A bucket that still spans several components is *unresolved*. Its members outside the largest component are compared
   with the others in tiles of bounded size, using a prefilter with no false negatives. The first pass verifies only
   enough pairs to connect each tile; if any of them fails, a second pass verifies all remaining candidate pairs.

Widely shared boilerplate, or a large group of documents just below the similarity threshold, produces a large
unresolved bucket. Such buckets are first pruned by counting the shingles unique to each document. A document with too
many to match any other is dropped. One with more than half the difference the threshold allows is flagged ``distant``:
no two such documents can match, so comparisons between them are skipped, as they are within a component.

A single fingerprint, bucket or pivot may cover a large fraction of all documents, so joins on these keys are salted.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from matchlens.llm.components import connected_components
from matchlens.llm.minhash import SimilaritySettings
from matchlens.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from matchlens.sources.scratch import materialize

# Performance tuning only; these do not affect the result.
TILE_ROWS = 512
PIVOT_BANDS = 2
PAIRS_PER_BATCH = 65_536


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` (the bucket's smallest node) for buckets with multiple members."""
    postings = representatives.select("node", explode("buckets").alias("bucket"))
    node_ranges = postings.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    shared_buckets = materialize(
        node_ranges.filter(col("pivot") < col("last")).drop("last")
    )
    return materialize(
        lookup_join(postings, shared_buckets, ["bucket"], col("node"), "inner")
    )


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with its most frequent pivot (``other``), if it occurs in at least ``PIVOT_BANDS`` buckets."""
    pivot_counts = (
        members.filter(col("node") != col("pivot")).groupBy("node", "pivot").count()
    )
    top_pivot = min_by("pivot", struct(-col("count"), "pivot")).alias("other")
    return (
        pivot_counts.filter(col("count") >= PIVOT_BANDS).groupBy("node").agg(top_pivot)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Flag each of the materialised ``pairs`` (``node``, ``other``) as ``linked`` if it passes the exact Jaccard check."""
    pair_nodes = broadcast_if_small(
        pairs.select(explode(array("node", "other")).alias("node"))
    )
    node_texts = texts.select("node", "text").join(pair_nodes, "node", "left_semi")
    with_node_text = salted_join(
        pairs, node_texts, ["node"], col("other"), find_hot_keys(pairs, ["node"])
    )
    with_both_texts = salted_join(
        with_node_text,
        node_texts.toDF("other", "other_text"),
        ["other"],
        col("node"),
        find_hot_keys(pairs, ["other"]),
    )
    return materialize(
        with_both_texts.select(
            "node", "other", similarity.confirms("text", "other_text").alias("linked")
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components, ["node"], xxhash64(*df.columns))
    return joined.withColumn("component", coalesce("component", "node"))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups, with per-bucket counts and an ``in_main`` flag.

    All ``distant`` members form one group (``party``), and the rest are grouped by ``component``. ``in_main`` marks
    members of the bucket's largest group, and ``outsiders`` counts the others.
    """
    members = members.select("bucket", "node", "distant", "component")
    group_key = when(~col("distant"), col("component"))
    group_counts = members.groupBy("bucket", group_key.alias("party")).count()
    bucket_stats = group_counts.groupBy("bucket").agg(
        max_by("party", "count").alias("main"),
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    unresolved = lookup_join(
        members,
        materialize(bucket_stats.filter(col("outsiders") > 0)),
        ["bucket"],
        col("node"),
        "inner",
    )
    return materialize(
        unresolved.withColumn("in_main", group_key.eqNullSafe(col("main")))
    )


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Prune large buckets by unique shingle count and return the members of all buckets that remain unresolved.

    A shingle is unique if it occurs in only one member across all large buckets.
    """
    is_large_bucket = col("outsiders") > TILE_ROWS
    large_bucket_nodes = members.filter(is_large_bucket).select("node")
    if large_bucket_nodes.count() == 0:
        return members
    node_texts = texts.join(broadcast_if_small(large_bucket_nodes), "node", "left_semi")
    shingles = node_texts.select(
        "node", explode_outer(similarity.shingles("text")).alias("shingle")
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique_counts = (
        doc_freqs.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    sizes = (
        node_texts.groupBy("node")
        .agg(count("*").alias("texts"), F.min("size").alias("size"))
        .filter("texts = 1")
    )
    size, num_unique = col("size"), col("private")
    is_isolated = 100 * (size - num_unique) < similarity.percent * size
    is_distant = ~similarity.allows(size, num_unique)
    distant_nodes = materialize(
        unique_counts.join(sizes, "node")
        .filter(is_distant)
        .select("node", is_isolated.alias("alone"))
    )
    flagged = members.filter(is_large_bucket).join(
        broadcast_if_small(distant_nodes), "node", "left"
    )
    pruned = flagged.filter(~col("alone").eqNullSafe(True)).withColumn(
        "distant", col("alone").isNotNull()
    )
    return members.filter(~is_large_bucket).unionByName(
        _find_unresolved_buckets(pruned)
    )


def _find_tile_candidates(
    similarity: SimilaritySettings, spanning: bool, members: dict[str, np.ndarray]
) -> Iterator[tuple[np.int64, np.int64]]:
    """Yield the probe-target pairs that may be near-duplicates. If ``spanning``, yield only a spanning forest."""
    nodes = members["node"]
    sizes = members["size"]
    components = members["component"]
    bitmap_words = min(map(len, members["parity"])) // 8
    parities = [
        np.frombuffer(parity, np.uint64).reshape(-1, bitmap_words)
        for parity in members["parity"]
    ]
    parities = np.array([np.bitwise_xor.reduce(parity) for parity in parities])
    targets = np.flatnonzero(~members["probe"])
    merged_components = components.copy()
    for probe in np.flatnonzero(members["probe"]):
        # Two members outside the main group are paired in both directions; only one needs checking.
        should_compare = members["in_main"][targets] | (
            components[targets] < components[probe]
        )
        candidates = targets[
            should_compare & (merged_components[targets] != merged_components[probe])
        ]
        hamming_distances = np.bitwise_count(
            parities[candidates] ^ parities[probe]
        ).sum(axis=1, dtype=np.int64)
        min_diff_sizes = np.maximum(
            hamming_distances, np.abs(sizes[candidates] - sizes[probe])
        )
        may_match = similarity.allows(sizes[candidates] + sizes[probe], min_diff_sizes)
        for candidate in candidates[may_match][
            np.argsort(min_diff_sizes[may_match], kind="stable")
        ]:
            if merged_components[candidate] != merged_components[probe]:
                yield max(nodes[probe], nodes[candidate]), min(
                    nodes[probe], nodes[candidate]
                )
                if spanning:
                    merged_components[
                        merged_components == merged_components[candidate]
                    ] = merged_components[probe]


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        tiles = batch["tile"]
        fields = {
            field.name: np.asarray(tiles.values.field(field.name))
            for field in tiles.type.value_type
        }
        for start, end in pairwise(tiles.offsets.to_pylist()):
            yield {name: values[start:end] for name, values in fields.items()}


def _find_candidate_pairs(
    similarity: SimilaritySettings, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs = (
        pair
        for tile in _iter_tiles(batches)
        for pair in _find_tile_candidates(similarity, spanning, tile)
    )
    while chunk := list(islice(pairs, PAIRS_PER_BATCH)):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), ["node", "other"])


def _plausible_pairs(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings, spanning: bool
) -> DataFrame:
    """Split unresolved buckets into tiles and return the candidate pairs that pass the prefilter.

    Tile rows (probes) are the members outside the main group, and tile columns (targets) are all members.
    """

    def count_blocks(size_col: str) -> Column:
        return ceil(col(size_col) / TILE_ROWS)

    def assign_block(size_col: str) -> Column:
        return pmod(xxhash64("node"), count_blocks(size_col))

    def explode_blocks(size_col: str) -> Column:
        return explode(sequence(lit(0), count_blocks(size_col) - 1))

    def build_entry(is_probe: bool) -> Column:
        return struct(
            "node",
            "component",
            "in_main",
            lit(is_probe).alias("probe"),
            "size",
            "parity",
        ).alias("entry")

    with_parity = members.join(texts.drop("text"), "node")
    non_main = with_parity.filter(~col("in_main"))
    probes = non_main.select(
        "bucket",
        assign_block("outsiders").alias("row"),
        explode_blocks("members").alias("column"),
        build_entry(True),
    )
    targets = with_parity.select(
        "bucket",
        explode_blocks("outsiders").alias("row"),
        assign_block("members").alias("column"),
        build_entry(False),
    )
    tile = sort_array(collect_list("entry")).alias("tile")
    tiles = (
        probes.unionByName(targets)
        .groupBy("bucket", "row", "column")
        .agg(tile)
        .select("tile")
    )
    return tiles.mapInArrow(
        partial(_find_candidate_pairs, similarity, spanning),
        "node bigint, other bigint",
    ).distinct()


def _cluster_distinct_sets(
    representatives: DataFrame, docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the connected components of the similarity graph over distinct shingle sets."""
    members = _find_shared_buckets(representatives)
    candidate_nodes = broadcast_if_small(materialize(members.select("node").distinct()))
    texts = (
        docs.select(col("doc_id").alias("node"), "text")
        .join(candidate_nodes, "node", "left_semi")
        .distinct()
    )
    with_parity = texts.withColumn("outline", similarity.outline("text")).select(
        "node", "text", "outline.*"
    )
    texts = materialize(with_parity).filter(col("size") > 0)

    checked_pairs = _verify_pairs(
        materialize(_build_pivot_pairs(members)), texts, similarity
    )
    components = connected_components(checked_pairs.filter("linked").drop("linked"))
    members = members.withColumn("distant", lit(False))
    for spanning in (True, False):
        members = _find_unresolved_buckets(
            _with_component(members.select("bucket", "node", "distant"), components)
        )
        if spanning:
            members = _prune_large_buckets(members, texts, similarity)
        pairs = materialize(_plausible_pairs(members, texts, similarity, spanning))
        if pairs.count() == 0:
            break
        checked_pairs = _verify_pairs(pairs, texts, similarity)
        any_linked, all_linked = checked_pairs.agg(
            bool_or("linked"), bool_and("linked")
        ).first()
        if any_linked:
            components = connected_components(
                components.union(checked_pairs.filter("linked").drop("linked"))
            )
        if all_linked:
            break
    return components


def near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest ID in the connected component, and that document is the one kept. Texts are never
    truncated. Texts that are null or have no words match nothing. Rows with a null ID also match nothing, and are kept
    with a null component. Rows that share an ID are treated as one document with the matches of all their texts.
    """
    typed_docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketched = typed_docs.select("doc_id", similarity.sketch("text").alias("sketch"))
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representatives = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"),
            F.max("doc_id").alias("last"),
            first("buckets").alias("buckets"),
        )
    )
    shared_fingerprints = representatives.filter(col("node") < col("last")).select(
        "fingerprint", "node"
    )
    duplicates = lookup_join(
        valid_sketches, shared_fingerprints, ["fingerprint"], col("doc_id"), "inner"
    ).select("doc_id", "node")
    set_components = _cluster_distinct_sets(representatives, typed_docs, similarity)
    components = connected_components(
        set_components.union(
            _with_component(duplicates, set_components).select("doc_id", "component")
        )
    )
    clustered = _with_component(
        sketches.select(col("doc_id").alias("node"), "n_shingles"), components
    )
    is_kept = col("node").eqNullSafe(col("component"))
    return clustered.select("node", "n_shingles", "component", is_kept).toDF(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Remove near-duplicates from ``docs`` and return the remaining rows unchanged.

    If several rows share an ID, one row with the lexicographically smallest text is kept.
    """
    id_counts = (
        near_duplicates(docs, similarity)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    ids_to_dedupe = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped = rows.join(
        broadcast_if_small(ids_to_dedupe), "doc_id", "left_anti"
    ).select("row")
    if ids_to_dedupe.filter("kept").count():
        duplicate_id_rows = rows.join(
            broadcast_if_small(ids_to_dedupe.filter("kept")), "doc_id", "left_semi"
        )
        min_text_row = min_by("row", coalesce("text", lit(""))).alias("row")
        deduped = deduped.union(
            duplicate_id_rows.groupBy("doc_id").agg(min_text_row).select("row")
        )
    return deduped.select("row.*")
