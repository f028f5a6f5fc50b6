"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Hash each document's shingles into groups and count them. Documents with identical sets form one equivalence class.
2. Assign classes to the cells where they could have a match (see ``shingles``). Split large cells into stripes of
   bounded size; each pair of stripes is a tile, the unit of work. Pairs among a large cell's closest duplicates need
   no tile (see ``cliques``).
3. Within each tile, use the R-trees to prune pairs by the sum of their element-wise minima (see ``count_tree``).
4. Fetch text only for classes in a candidate pair, and verify those pairs against the actual shingle sets.
5. Emit one edge and one link count per class from each tile, instead of every pair, then compute connected components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from civistrata.llm.batches import map_groups, find_run_offsets
from civistrata.llm.cliques import find_cliques
from civistrata.llm.columns import column
from civistrata.llm.count_tree import PAIRS_PER_STEP, CountTree, find_candidate_pairs
from civistrata.llm.shingles import CELL_BITS, SimilarityConfig, profile_shingle_sets
from civistrata.llm.text import text_key
from civistrata.operators.components import find_local_components, with_component
from civistrata.operators.joins import broadcast_if_small
from civistrata.operators.ranking import top_per_group
from civistrata.session import checkpoint_to_shared_dir, materialize_as_parquet
from civistrata.sources.datasets import read_dataset

SHINGLES_PER_STRIPE = 1 << 20
# Fixed overhead added to each class's shingle count, which caps a stripe at about 1,000 short texts.
CLASS_WEIGHT = 1024
BITSET_CHUNK_BITS = 1 << 14
# Sentinel ``kind`` for classes known not to match each other. It cannot collide with a cell id, and hence a clique id.
SEPARATE_CELL_OFFSET = 1 << CELL_BITS

SIMILAR_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) END AS shingles
    FROM worded),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM postings a JOIN postings b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT partner, origin FROM reach JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(origin) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""


def _class_weight() -> Column:
    return col("n_shingles") + CLASS_WEIGHT


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto the checkpointed ``df``. If its keys can be broadcast, only matching texts are shuffled."""
    matched_texts = (
        texts.join(
            broadcast_if_small(df.select("text_key").distinct()),
            "text_key",
            "left_semi",
        ).select(unhex("text_key").alias("digest"), col("text").cast("binary"))
        # Deduplicate on a column other than the join key to preserve skew-join splits for heavily duplicated texts.
        .dropDuplicates(["digest"])
    )
    return df.withColumn("digest", unhex("text_key")).join(matched_texts, "digest")


def _find_large_cell_cliques(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_stripe: int,
) -> DataFrame:
    """Return the classes (text_key, copies) in the ``clique`` of their largest cell, if it needs multiple tiles."""
    cell_weights = members.groupBy("cell").agg(F.sum(_class_weight()).alias("weight"))
    large_cells = checkpoint_to_shared_dir(
        cell_weights.filter(col("weight") > shingles_per_stripe)
    )
    if large_cells.isEmpty():
        return members.select("text_key", "copies", col("cell").alias("clique")).limit(
            0
        )
    largest_cell = max_by("cell", struct("weight", "cell")).alias("cell")
    cell_assignments = checkpoint_to_shared_dir(
        members.join(large_cells, "cell")
        .groupBy("text_key", "copies")
        .agg(largest_cell)
    )
    return find_cliques(
        materialize_as_parquet(_join_texts(cell_assignments, texts), "crowded-texts"),
        similarity,
    )


def _assign_tiles(members: DataFrame, shingles_per_stripe: int) -> DataFrame:
    """Replicate each class to every ``tile`` (cell, low stripe, high stripe) that includes one of its stripes.

    Pairs with the same non-null ``kind`` are already resolved. Members of a cell's largest kind go into dedicated
    trailing stripes, which are never paired with each other.
    """

    def count_stripes(weight: Column) -> Column:
        return ceil(weight / shingles_per_stripe)

    largest_kind = F.max(when(col("kind").isNotNull(), struct("weight", "kind")))
    resolved_weight = zeroifnull(largest_kind["weight"])
    cell_stats = (
        members.groupBy("cell", "kind")
        .agg(
            count("*").alias("members"),
            F.sum(least(_class_weight(), lit(shingles_per_stripe))).alias("weight"),
        )
        .groupBy("cell")
        .agg(
            F.sum("members").alias("members"),
            largest_kind["kind"].alias("settled_kind"),
            count_stripes(resolved_weight).alias("settled"),
            count_stripes(F.sum("weight") - resolved_weight).alias("loose"),
        )
        .filter("members > 1 AND loose > 0")
    )
    is_resolved = col("kind") == col("settled_kind")
    key_hash = xxhash64("text_key")
    n_unresolved_stripes = col("loose")
    max_other_stripe = (
        when(is_resolved, n_unresolved_stripes).otherwise(
            n_unresolved_stripes + col("settled")
        )
        - 1
    )
    tile = struct(
        "cell",
        least("stripe", "other").alias("low"),
        greatest("stripe", "other").alias("high"),
    )
    return (
        members.join(checkpoint_to_shared_dir(cell_stats), "cell")
        .withColumn(
            "stripe",
            when(
                is_resolved, n_unresolved_stripes + pmod(key_hash, "settled")
            ).otherwise(pmod(key_hash, n_unresolved_stripes)),
        )
        .withColumn("other", explode(sequence(lit(0), max_other_stripe)))
        .select(
            tile.alias("tile"), "stripe", "text_key", "copies", "kind", "count_vector"
        )
    )


def _search_tile(similarity: SimilarityConfig, members: list[dict]) -> Iterator[tuple]:
    """Yield the members of candidate pairs, indexed by ``slot``. Each pair is recorded in one member's bitset."""
    tile = members[0]["tile"]
    vectors = np.stack(
        [np.frombuffer(member["count_vector"], np.int32) for member in members]
    )
    stripes = np.array([member["stripe"] for member in members])
    low_indices = np.flatnonzero(stripes == tile["low"])
    high_indices = np.flatnonzero(stripes == tile["high"])
    if not len(low_indices) or not len(high_indices):
        return
    tree = CountTree(vectors[low_indices])
    left, right = find_candidate_pairs(
        tree,
        tree if tile["low"] == tile["high"] else CountTree(vectors[high_indices]),
        similarity,
    )
    pair_mask = np.zeros((len(members), len(members)), bool)
    pair_mask[low_indices[left], high_indices[right]] = True
    kinds = np.array(
        [
            -1 - i if member["kind"] is None else member["kind"]
            for i, member in enumerate(members)
        ]
    )
    pair_mask &= kinds[:, None] != kinds
    candidate_indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    for slot, partner_bitset in enumerate(
        np.packbits(pair_mask[candidate_indices][:, candidate_indices], axis=1)
    ):
        member = members[candidate_indices[slot]]
        yield tile, slot, member["text_key"], member["copies"], partner_bitset.tobytes()


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each given pair of ``sets``, using bitsets over elements in multiple sets."""
    elements = np.concatenate(sets)
    sort_order = np.argsort(elements)
    frequencies = np.diff(find_run_offsets(elements[sort_order]))
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[
        sort_order
    ][np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    bit_indices = np.repeat(np.arange(len(frequencies)), frequencies)

    intersection_sizes = np.zeros(len(left), np.int64)
    for first_bit in range(0, len(frequencies), BITSET_CHUNK_BITS):
        chunk = slice(
            *np.searchsorted(bit_indices, [first_bit, first_bit + BITSET_CHUNK_BITS])
        )
        membership = np.zeros(
            (
                len(sets),
                min(BITSET_CHUNK_BITS, (len(frequencies) - first_bit + 63) // 64 * 64),
            ),
            bool,
        )
        membership[set_indices[chunk], bit_indices[chunk] - first_bit] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for start in range(0, len(left), PAIRS_PER_STEP):
            batch = slice(start, start + PAIRS_PER_STEP)
            intersection_sizes[batch] += np.bitwise_count(
                bitsets[left[batch]] & bitsets[right[batch]]
            ).sum(axis=1, dtype=np.int64)
    return intersection_sizes


def _verify_tile(similarity: SimilarityConfig, members: list[dict]) -> Iterator[tuple]:
    """Verify a tile's candidate pairs, yielding each linked member's component ``anchor`` and linked row count."""
    members.sort(key=lambda member: member["slot"])
    partner_bitsets = np.stack(
        [np.frombuffer(member["partners"], np.uint8) for member in members]
    )
    left, right = np.nonzero(np.unpackbits(partner_bitsets, axis=1))

    # Deduplicate pairs that occur in several cells by verifying them only in the lowest one.
    cell = members[0]["tile"]["cell"]
    lower_cells = [
        np.array([other for other in member["cells"] if other < cell], np.int64)
        for member in members
    ]
    is_lowest_cell = _compute_intersection_sizes(lower_cells, left, right) == 0
    left = left[is_lowest_cell]
    right = right[is_lowest_cell]
    if not len(left):
        return

    shingle_sets = [similarity.shingles(member["text"]) for member in members]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    is_similar = similarity.reached(
        _compute_intersection_sizes(shingle_sets, left, right),
        sizes[left],
        sizes[right],
    )
    left, right = left[is_similar], right[is_similar]

    row_counts = np.array([member["copies"] for member in members])
    link_counts = np.bincount(left, row_counts[right], len(members)) + np.bincount(
        right, row_counts[left], len(members)
    )
    component_roots = find_local_components(len(members), left, right)
    for slot in np.flatnonzero(link_counts):
        yield members[slot]["text_key"], members[component_roots[slot]][
            "text_key"
        ], int(link_counts[slot])


def _find_similarity_links(
    classes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_stripe: int,
) -> DataFrame:
    """Return the edges and link counts from all cliques and tiles as (text_key, anchor, links)."""
    members = classes.withColumn("cell", explode("cells"))
    cliques = _find_large_cell_cliques(members, texts, similarity, shingles_per_stripe)
    clique_stats = cliques.groupBy("clique").agg(
        F.min("text_key").alias("anchor"), F.sum("copies").alias("size")
    )
    clique_links = cliques.join(
        checkpoint_to_shared_dir(clique_stats), "clique"
    ).selectExpr("text_key", "anchor", "size - copies")

    # A class with too few shared shingles to match its own size can only match a smaller one, so no two of them link.
    needs_smaller_match = ~similarity.reached(
        col("n_shared"), col("n_shingles"), col("n_shingles")
    )
    kind = coalesce("clique", when(needs_smaller_match, SEPARATE_CELL_OFFSET))
    candidates = map_groups(
        _assign_tiles(
            members.join(cliques.drop("copies"), "text_key", "left").withColumn(
                "kind", kind
            ),
            shingles_per_stripe,
        ),
        "tile",
        partial(_search_tile, similarity),
        "tile struct<cell: long, low: long, high: long>, slot int, text_key string, copies long, partners binary",
    )
    all_cells = collect_set("tile.cell").over(Window.partitionBy("digest"))
    verified_links = map_groups(
        _join_texts(checkpoint_to_shared_dir(candidates), texts).withColumn(
            "cells", all_cells
        ),
        "tile",
        partial(_verify_tile, similarity),
        "text_key string, anchor string, links long",
    )
    return checkpoint_to_shared_dir(verified_links.union(clique_links))


def _run_similarity_join(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    similarity: SimilarityConfig,
    shingles_per_stripe: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle profile, and the link count and component ``head`` of each linked ``set_key``."""
    text = column(text_col)
    texts = docs.select(
        column(id_col).alias("doc_id"),
        text_key(text).alias("text_key"),
        text.alias("text"),
    )
    profiles = materialize_as_parquet(
        profile_shingle_sets(texts, similarity), "shingle-profiles"
    )
    classes = checkpoint_to_shared_dir(
        profiles.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            count("*").alias("copies"),
            F.min("text_key").alias("text_key"),
            F.min(
                struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
            ).alias("head"),
            *(
                first(name).alias(name)
                for name in ("n_shingles", "n_shared", "count_vector", "cells")
            ),
        )
    )
    links = _find_similarity_links(classes, texts, similarity, shingles_per_stripe)
    linked_classes = (
        classes.join(
            links.groupBy("text_key").agg(F.sum("links").alias("links")),
            "text_key",
            "left",
        )
        .select(
            "set_key",
            "text_key",
            "head",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    linked_classes = checkpoint_to_shared_dir(
        with_component(linked_classes, "text_key", links.select("text_key", "anchor"))
    )
    representatives = checkpoint_to_shared_dir(
        linked_classes.groupBy("component").agg(F.min("head").alias("head"))
    )
    return profiles, linked_classes.drop("head").join(
        representatives, "component"
    ).select("set_key", "n_links", "head")


def similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    shingles_per_stripe: int = SHINGLES_PER_STRIPE,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    ``n_links`` is the number of other rows similar to this one. ``component_id`` is the smallest id in the row's
    connected component, including its own, and is null only if all those ids are null. Texts that are null or have no
    words match nothing. Duplicate rows match each other, but sharing an id alone is not a match. Long texts are not
    truncated. Other columns are ignored.
    """
    profiles, linked_classes = _run_similarity_join(
        docs, id_col, text_col, similarity, shingles_per_stripe
    )
    singletons = profiles.filter("set_key IS NULL").select("doc_id", "n_shingles")
    candidates = profiles.filter("set_key IS NOT NULL").select(
        "doc_id", "n_shingles", "set_key"
    )
    return singletons.unionByName(
        candidates.join(linked_classes, "set_key", "left"), allowMissingColumns=True
    ).select(
        col("doc_id").alias(id_col),
        "n_shingles",
        coalesce("head.doc_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`similar_groups` component, preserving all columns.

    Ties on the id are broken by row content, so the result is deterministic. Rows with no words are always kept.
    """
    profiles, linked_classes = _run_similarity_join(
        docs, id_col, text_col, similarity, SHINGLES_PER_STRIPE
    )
    text_variants = (
        profiles.filter("set_key IS NOT NULL").select("set_key", "text_key").distinct()
    )
    keep_flags = text_variants.join(linked_classes, "set_key").select(
        "text_key",
        (col("text_key") == col("head.text_key")).alias("stays"),
        col("head.doc_id").alias("head_id"),
    )
    flagged_docs = docs.select(
        struct(*map(column, docs.columns)).alias("row"),
        column(id_col).alias("id"),
        text_key(column(text_col)).alias("text_key"),
    ).join(broadcast_if_small(keep_flags), "text_key", "left")
    representatives = flagged_docs.filter("stays AND id <=> head_id").withColumn(
        "digest", unhex("text_key")
    )
    representatives = top_per_group(
        representatives, ["digest"], [xxhash64(col("row").cast("string"))], 1
    )
    return (
        flagged_docs.filter("stays IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return similar_groups(read_dataset(spark, data_dir, "documents"))
