"""Exact Jaccard similarity self-join on word shingles, using universe partitioning and the pigeonhole principle.

1. Index each document's segment subsets. Most documents have enough unique subsets to cover all required probes at
   zero cost, which proves that they have no match.
2. Index the distinct texts of the remaining documents along with their one-deletion neighbourhoods, and allocate
   each text the probes with the shortest inverted lists.
3. Group the members of the probed lists into tiles of bounded size, and verify the candidate pairs in each tile
   against their actual shingles.

`find_similar_pairs` returns every similar pair of distinct texts. When only connected components are needed, pairs
are not enumerated and those already connected are not verified, so the cost of a near-duplicate cluster is roughly
linear in its size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from contactlake.llm.allocation import allocate_probes
from contactlake.llm.frames import unpack_rows, materialize_lookup, pack_row
from contactlake.llm.segment_index import estimate_bucket_count, find_shared_entries
from contactlake.llm.shingles import Similarity
from contactlake.llm.tiles import (
    ALL_LINKS_SCHEMA,
    SPANNING_LINKS_SCHEMA,
    all_links,
    spanning_links,
)
from contactlake.operators.components import connected_components
from contactlake.operators.joins import join_lookup
from contactlake.sources.scratch import materialize

NEAR_DUPLICATE_SIMILARITY = Similarity.at_least(0.8, width=5)

_BLOCK_BYTES = 1 << 20
# Fixed overhead added to each text's size, which bounds the row count of a block of very short texts.
_MEMBER_BYTES = 512
_LINKS_PER_TASK = 1 << 21


class SimilarPairs(NamedTuple):
    """Similarity join result. Documents with identical text form a class, identified by their smallest id."""

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_bytes: int = _BLOCK_BYTES,
) -> SimilarPairs:
    """Find all similar pairs without expanding exact duplicates. Cost grows with the links between distinct texts.

    `members` has one row per document: `doc_id`, `class_id`, and `n_links`, the number of other rows similar to it.
    `pairs` has one row per pair of similar classes: `class_id`, the larger `other_class_id`, and `n_shared` and
    `n_union`, the sizes of the intersection and union of their shingle sets.

    Edge cases are handled as in `find_similarity_components`. Different texts with the same id form separate classes,
    and all rows with that id report the smallest class id and the highest link count among them.
    """
    candidates, texts, members = _generate_candidates(docs, similarity)
    verified = _verify_tiles(
        _build_all_tiles(members, texts, block_bytes),
        all_links,
        ALL_LINKS_SCHEMA,
        similarity,
    )
    links = materialize(verified.distinct(), "pairs")
    duplicate_counts = candidates.groupBy("digest").agg(count("*").alias("copies"))
    classes = texts.select("digest", "owner", col("doc_id").alias("class_id")).join(
        duplicate_counts, "digest"
    )
    classes = materialize(classes, "classes")
    other_classes = classes.select("owner", "class_id", "copies").toDF(
        "other", "other_class_id", "reached"
    )

    class_links = join_lookup(
        join_lookup(links, classes, "owner"), other_classes, "other"
    )
    id_cols = ["class_id", "other_class_id"]
    pairs = class_links.select(
        least(*id_cols).alias(id_cols[0]),
        greatest(*id_cols).alias(id_cols[1]),
        "n_shared",
        "n_union",
    )

    symmetric_links = links.select("owner", "other").union(
        links.select("other", "owner")
    )
    neighbour_counts = (
        join_lookup(symmetric_links, other_classes, "other")
        .groupBy("owner")
        .agg(F.sum("reached").alias("reached"))
    )
    class_stats = classes.join(neighbour_counts, "owner", "left").withColumn(
        "n_links", col("copies") - 1 + zeroifnull("reached")
    )
    doc_stats = join_lookup(candidates, class_stats, "digest").groupBy("doc_id")
    doc_stats = doc_stats.agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")
    )
    defaults = {
        "class_id": coalesce("class_id", "doc_id"),
        "n_links": zeroifnull("n_links"),
    }
    return SimilarPairs(
        join_lookup(docs.select("doc_id"), doc_stats, "doc_id", "left").withColumns(
            defaults
        ),
        pairs,
    )


def find_similarity_components(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A text that is null or has no words has no shingles and no links; long texts are not truncated. The threshold is
    inclusive. Rows that share an id are treated as one node, and a row with a null id has no links and a null
    component. Columns other than `doc_id` and `text` are ignored, and empty input returns no rows.
    """

    @arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, similarity.shingle_hashes(texts)), pa.int64())

    shingle_counts = docs.select("doc_id", count_shingles("text").alias("n_shingles"))
    with_components = join_lookup(
        shingle_counts,
        _assign_component_ids(docs, similarity, block_bytes),
        "doc_id",
        "left",
    )
    return with_components.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Keep one row, with the smallest id, per component from `find_similarity_components`. Columns are unchanged."""
    rows = docs.select(pack_row(docs), "doc_id")
    components = _assign_component_ids(docs, similarity, block_bytes)
    representatives = join_lookup(
        rows, components.filter("doc_id = component_id"), "doc_id", "semi"
    )
    deduplicated = representatives.groupBy("doc_id").agg(
        max_by("row", "row.text").alias("row")
    )
    return unpack_rows(
        join_lookup(rows, components, "doc_id", "anti").unionByName(deduplicated), {}
    )


def _assign_component_ids(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the `component_id` of every `doc_id` that may have a match."""
    candidates, texts, members = _generate_candidates(docs, similarity)

    def verify(tiles: DataFrame) -> DataFrame:
        return _verify_tiles(tiles, spanning_links, SPANNING_LINKS_SCHEMA, similarity)

    links = materialize(
        verify(_build_anchor_tiles(members, texts, block_bytes)), "links"
    )
    multi_block_anchors = (
        _count_blocks_per_anchor(members, block_bytes)
        .filter("blocks > 1")
        .select("anchor")
    )
    if not multi_block_anchors.isEmpty():
        links = _find_connected_components(links)
        unresolved = join_lookup(members, multi_block_anchors, "anchor", "semi")
        links = links.union(
            verify(_build_cross_component_tiles(unresolved, links, texts, block_bytes))
        )
    duplicates = join_lookup(
        candidates, texts.select("digest", col("doc_id").alias("first")), "digest"
    )
    components = _find_connected_components(
        materialize(links.union(duplicates.select("doc_id", "first")), "links")
    )
    labels = candidates.select("doc_id", col("doc_id").alias("component")).union(
        components
    )
    return materialize_lookup(
        labels.groupBy("doc_id").agg(F.min("component").alias("component_id")), "groups"
    )


def _generate_candidates(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate documents, their distinct texts, and the neighbourhoods in which to compare those texts."""
    candidates = _find_candidate_docs(docs, similarity)
    distinct_texts = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), any_value("text").alias("text")
    )
    texts = materialize(
        distinct_texts.withColumn("owner", monotonically_increasing_id()),
        "distinct-texts",
    )
    n_buckets = estimate_bucket_count(texts, with_deletions=True)
    allocation = allocate_probes(
        find_shared_entries(texts, similarity, True, n_buckets), n_buckets
    )
    return candidates, texts, _build_neighbourhoods(allocation, texts)


def _find_candidate_docs(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the documents whose shared subset count exceeds `spare` in any band, with a `digest` of their text."""
    rows = docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    shared_entries = find_shared_entries(
        rows.toDF("owner", "text"),
        similarity,
        False,
        estimate_bucket_count(rows, with_deletions=False),
    )
    bands_over_limit = (
        shared_entries.groupBy("owner", "band", "spare").count().filter("count > spare")
    )
    candidate_ids = materialize_lookup(
        bands_over_limit.select(col("owner").alias("doc_id")).distinct(), "suspect-ids"
    )
    candidates = join_lookup(rows, candidate_ids, "doc_id", "semi").filter(
        col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return materialize(
        candidates.withColumn("digest", unhex(sha2("text", 256))), "suspects"
    )


def _build_neighbourhoods(allocation: DataFrame, texts: DataFrame) -> DataFrame:
    """Group the probed lists by their smallest member, the `anchor`. Return each anchor and member with its lists.

    Similar texts share many lists but few anchors, so each text is replicated to only a few tiles.
    """
    text_sizes = texts.select(
        "owner", "doc_id", (octet_length("text") + _MEMBER_BYTES).alias("bytes")
    )
    entries = materialize(allocation, "allocation")
    is_probe = col("is_probe")
    anchors = (
        entries.groupBy("list")
        .agg(when(bool_or(is_probe), F.min("owner")).alias("anchor"))
        .dropna()
    )
    members = join_lookup(entries, anchors, "list").groupBy("anchor", "owner")
    postings, probes = (
        collect_list(when(condition, col("list")))
        for condition in (~is_probe, is_probe)
    )
    return materialize(
        members.agg(postings.alias("posts"), probes.alias("probes")).join(
            text_sizes, "owner"
        ),
        "members",
    )


def _count_blocks_per_anchor(members: DataFrame, block_bytes: int) -> DataFrame:
    total_bytes = F.sum(least("bytes", lit(block_bytes)))
    return members.groupBy("anchor").agg(
        ceil(total_bytes / block_bytes).alias("blocks")
    )


def _build_anchor_tiles(
    members: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Build one tile per block of a neighbourhood, replicating the anchor to each.

    This fully resolves single-block neighbourhoods and connects most members of larger ones.
    """
    with_block_counts = join_lookup(
        members, _count_blocks_per_anchor(members, block_bytes), "anchor"
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    own_block = array(pmod(xxhash64("owner"), "blocks"))
    tile_id = explode(
        when(col("owner") == col("anchor"), all_blocks).otherwise(own_block)
    )
    return (
        _join_texts(with_block_counts, texts)
        .withColumn("component", col("doc_id"))
        .withColumn("tile", tile_id)
    )


def _build_cross_component_tiles(
    members: DataFrame, components: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Build one tile per block pair of a neighbourhood, skipping pairs entirely within its largest component."""
    labelled = join_lookup(
        members, components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "doc_id")), "members"
    )
    component_sizes = labelled.groupBy("anchor", "component").agg(
        F.sum(least("bytes", lit(block_bytes))).alias("bytes")
    )
    layout = component_sizes.groupBy("anchor").agg(
        F.max(struct("bytes", "component"))["component"].alias("largest"),
        ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("outer"),
        ceil(F.max("bytes") / block_bytes).alias("inner"),
    )
    in_largest = col("component") == col("largest")
    owner_hash = xxhash64("owner")
    n_outer = col("outer")
    block = when(in_largest, n_outer + pmod(owner_hash, "inner")).otherwise(
        pmod(owner_hash, n_outer)
    )
    partner_block = explode(
        sequence(lit(0), n_outer + when(in_largest, 0).otherwise(col("inner")) - 1)
    )
    paired = _join_texts(
        join_lookup(labelled, layout.filter(n_outer > 0), "anchor"), texts
    ).withColumn("partner", partner_block)
    tile_id = least(block, "partner") * (n_outer + col("inner")) + greatest(
        block, "partner"
    )
    return paired.withColumn("tile", tile_id)


def _build_all_tiles(
    members: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tiles that pair each `block` of a neighbourhood with every `partner` block, including itself."""
    with_block_counts = _join_texts(
        join_lookup(members, _count_blocks_per_anchor(members, block_bytes), "anchor"),
        texts,
    )
    partner_block = explode(sequence(lit(0), col("blocks") - 1))
    paired = with_block_counts.withColumn(
        "block", pmod(xxhash64("owner"), "blocks")
    ).withColumn("partner", partner_block)
    return paired.withColumn(
        "tile", least("block", "partner") * col("blocks") + greatest("block", "partner")
    )


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return join_lookup(members, texts.select("owner", "text"), "owner")


def _verify_tiles(
    tiles: DataFrame,
    find_links: Callable[[pa.Table, Similarity], pa.Table],
    schema: str,
    similarity: Similarity,
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return find_links(tile, similarity)

    return tiles.groupBy("anchor", "tile").applyInArrow(verify_tile, schema)


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of materialized links.

    Links are first merged within each partition, which avoids most of the global iterations.
    """
    n_partitions = links.count() // _LINKS_PER_TASK + 1
    return connected_components(
        links.repartition(n_partitions).mapInArrow(
            _merge_links, "node bigint, component bigint"
        )
    )


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch["node"], batch["component"]] for batch in batches),
        ]
    )
    nodes, edges = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while ((roots := parents[edges])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
