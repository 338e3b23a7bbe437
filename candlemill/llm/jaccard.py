"""Exact Jaccard similarity join on word n-grams, implemented as a distributed prefix-tree join.

1. Sort every shingle set in the same global order, rarest first, and deduplicate identical sets.
2. Apply prefix filtering: similar sets share many of their prefix shingles. These are counted
   exactly, and each shared shingle maps to a block keyed by the smallest document id that has it.
   A set is assigned to the blocks of all but its most frequent prefix shingles, so near-duplicates
   land in a few blocks, and boilerplate shared by otherwise different documents does not put them
   in the same block.
3. Split blocks into tiles of bounded size and join each tile with a trie. A pair is counted only
   in the first block that contains both sets, and therefore exactly once.
4. Emit link counts and a spanning forest per tile, never the pairs themselves, and compute
   connected components from the forests.

Counting links requires every tile, which is quadratic in the size of a near-duplicate group.
Computing only the components is cheaper: a block's slices are first joined along a tree, and only
the sets left outside its largest component are then compared with all the others.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.frames import KeyFilter, materialize_compactly, anti_join_on_key
from candlemill.llm.set_trie import find_similar_sets
from candlemill.llm.shingles import ShingleOrder
from candlemill.llm.tasks import share, with_computed_columns
from candlemill.operators.components import find_connected_components
from candlemill.runtime import materialize

# When sizing tiles, this many shingles count as one additional set.
_SHINGLES_PER_SET = 512
# Prefixes are extended beyond the minimum length by the set size divided by this value.
_PREFIX_EXTENSION = 10
# Number of children per node in the tree of a block's slices.
_TREE_FANOUT = 8


def find_similarity_groups(
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    tile_sets: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``n_links`` and ``n_rows`` for each ``doc_id``.

    Two documents are linked if their sets of ``words``-word shingles (see ``ShingleOrder.sets``)
    have at least the given Jaccard ``similarity``, compared as exact fractions. ``component_id`` is
    the smallest id in the connected component, and ``n_links`` is the number of linked documents,
    including exact duplicates. Each task joins about ``tile_sets`` sets per side; this does not
    affect the result. If ``count_links`` is false, ``n_links`` is omitted and the same components
    are found without comparing all pairs in a large group.

    Null or blank texts have no shingles and no links. Rows with the same id are treated as one
    document, represented by their largest set. Rows with a null id and all other columns are
    ignored. Empty input returns no rows.
    """
    if words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need a word, and the similarity must be above 0 and at most 1."
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    order = share(texts, ShingleOrder.fit(texts, words))

    prefixes = materialize(_build_shingle_sets(texts, order, threshold))
    largest_sets = prefixes.groupBy("doc_id").agg(
        F.max(struct("n_shingles", "digest")).alias("set"), F.count("*").alias("n_rows")
    )
    doc_digests = materialize(largest_sets.select("doc_id", "set.*", "n_rows"))
    distinct_sets = materialize(
        doc_digests.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    duplicate_ids = doc_digests.join(distinct_sets, "doc_id", "left_anti").select(
        "doc_id"
    )
    members = _assign_blocks(
        anti_join_on_key(prefixes, duplicate_ids, "doc_id"), distinct_sets, threshold
    )
    members = materialize(_assign_slices(members, tile_sets))

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    def join_slices(sliced_members: DataFrame, partners: Column) -> DataFrame:
        sets = _build_shingle_sets(
            KeyFilter(sliced_members, "doc_id").possible(texts), order
        )
        tiles = _tiles(sliced_members, sets, partners).groupBy("block", "low", "high")
        forests = tiles.applyInArrow(join_tile, "node long, other long, links long")
        return materialize_compactly(forests)

    forests = join_slices(
        members, _index_range(col("slices")) if count_links else _tree_neighbours()
    )
    roots = find_connected_components(forests)
    if (
        not count_links
        and not (
            unresolved_blocks := _find_multi_component_blocks(members, roots, tile_sets)
        ).isEmpty()
    ):
        extra_forests = join_slices(
            _reslice_non_core_first(members, roots, unresolved_blocks),
            _index_range(col("reach")),
        )
        forests, roots = forests.union(extra_forests), find_connected_components(
            extra_forests.drop("links").union(roots)
        )

    groups = doc_digests.join(
        _assign_digest_components(distinct_sets, forests, roots), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "n_rows",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``documents``, keeping the smallest id in each ``find_similarity_groups`` group.

    The schema is unchanged. Texts without words and rows with a null id are kept. Among rows with
    the same id, only the one with the longest text is kept.
    """
    groups = find_similarity_groups(documents, words, similarity, count_links=False)
    is_duplicate = col("component_id") != col("doc_id")
    affected_docs = materialize(groups.filter(is_duplicate | (col("n_rows") > 1)))
    key_filter = KeyFilter(affected_docs, "doc_id")

    has_id = col("doc_id").isNotNull()
    candidates = key_filter.possible(documents.filter(has_id)).select(
        "doc_id", struct("*").alias("row")
    )
    longest_first = Window.partitionBy("doc_id").orderBy(
        length("row.text").desc(), "row.text"
    )
    deduplicated = (
        candidates.join(affected_docs.filter(is_duplicate), "doc_id", "left_anti")
        .withColumn("place", row_number().over(longest_first))
        .filter(col("place") == 1)
    )
    unaffected = key_filter.impossible(documents.filter(has_id)).union(
        documents.filter(~has_id)
    )
    return unaffected.union(deduplicated.select("row.*"))


def _build_shingle_sets(
    texts: DataFrame, order: Broadcast, prefix_threshold: Fraction = Fraction(0)
) -> DataFrame:
    """Compute the ``digest``, size (``n_shingles``) and prefix (``shingles``) of each text's set.

    The prefix length is the maximum number of shingles a match can lack at similarity
    ``prefix_threshold``, plus one, plus the prefix extension. A threshold of 0 keeps the full set.
    """
    numerator, denominator = prefix_threshold.as_integer_ratio()

    def prefix_length(size: int) -> int:
        return (
            size * (denominator - numerator) // denominator
            + 1
            + size // _PREFIX_EXTENSION
        )

    def compute_set_columns(
        order: ShingleOrder, rows: pa.StructArray
    ) -> dict[str, object]:
        sets = order.sets(rows.field("text"))
        return {
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "n_shingles": [len(shingles) for shingles in sets],
            "shingles": [shingles[: prefix_length(len(shingles))] for shingles in sets],
        }

    schema = "digest binary, n_shingles long, shingles array<long>"
    return with_computed_columns(
        texts, lambda: partial(compute_set_columns, order.value), schema
    ).drop("text")


def _assign_blocks(
    prefixes: DataFrame, distinct_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return one row per distinct set and ``block``, listing the set's ``earlier`` blocks.

    The prefixes of similar sets overlap by more than the smaller set's prefix extension, so both
    retain their rarest common shingle after dropping that many of their most frequent shingles.
    """
    postings = prefixes.select("doc_id", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("block")
    )
    shared_shingles = materialize_compactly(shingle_counts.filter(col("n") > 1))
    shared_postings = (
        KeyFilter(shared_shingles, "shingle")
        .possible(postings)
        .join(shared_shingles, "shingle")
    )
    blocks_by_frequency = sort_array(collect_list(struct("n", "block")))["block"]
    doc_blocks = (
        shared_postings.repartition("doc_id")
        .groupBy("doc_id")
        .agg(blocks_by_frequency.alias("blocks"))
    )

    numerator, denominator = similarity.as_integer_ratio()
    min_extension = expr(
        f"n_shingles * {numerator} div {denominator * _PREFIX_EXTENSION}"
    ).cast("int")
    selected_blocks = F.slice(
        "blocks", 1, greatest(F.size("blocks") - min_extension, lit(0))
    )
    return materialize_compactly(
        doc_blocks.join(distinct_sets, "doc_id")
        .withColumn("blocks", array_distinct(selected_blocks))
        .withColumn("block", explode("blocks"))
        .withColumn("earlier", F.filter("blocks", lambda block: block < col("block")))
        .drop("blocks")
    )


def _assign_slices(members: DataFrame, tile_sets: int) -> DataFrame:
    """Hash each member into one ``slice`` of its block's ``slices``, dropping singleton blocks."""
    n_slices = ceil(_total_size() / tile_sets)
    block_sizes = members.groupBy("block").agg(
        n_slices.alias("slices"), F.count("*").alias("n")
    )
    shared_blocks = materialize(block_sizes.filter(col("n") > 1).drop("n"))
    return members.join(shared_blocks, "block").withColumn(
        "slice", pmod(xxhash64("doc_id"), "slices")
    )


def _total_size() -> Column:
    return F.sum(1 + col("n_shingles") / _SHINGLES_PER_SET)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _tree_neighbours() -> Column:
    """Return a member's slice, its parent and its children. This fully covers two-slice blocks."""
    slice_id = col("slice")
    children = (slice_id * _TREE_FANOUT + child for child in range(1, _TREE_FANOUT + 1))
    neighbours = array(floor((slice_id - 1) / _TREE_FANOUT), slice_id, *children)
    return F.filter(neighbours, lambda index: (index >= 0) & (index < col("slices")))


def _find_partially_joined_blocks(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of blocks not fully covered by the tree join, with their current ``root``."""
    doc_roots = roots.withColumnRenamed("node", "doc_id")
    members_with_roots = members.filter(col("slices") > 2).join(
        doc_roots, "doc_id", "left"
    )
    return members_with_roots.withColumn("root", coalesce("root", "doc_id"))


def _find_multi_component_blocks(
    members: DataFrame, roots: DataFrame, tile_sets: int
) -> DataFrame:
    """Return the partially joined blocks that contain more than one component.

    ``core`` is the root of the largest component, and ``outer_slices`` is the number of slices
    needed to hold all the others.
    """
    components = _find_partially_joined_blocks(members, roots).groupBy("block", "root")
    blocks = components.agg(_total_size().alias("size")).groupBy("block")
    block_stats = blocks.agg(
        F.max(struct("size", "root"))["root"].alias("core"),
        ceil((F.sum("size") - F.max("size")) / tile_sets).alias("outer_slices"),
        F.count("*").alias("n"),
    )
    return materialize(block_stats.filter(col("n") > 1).drop("n"))


def _reslice_non_core_first(
    members: DataFrame, roots: DataFrame, unresolved_blocks: DataFrame
) -> DataFrame:
    """Reslice multi-component blocks, pairing each member with the slices below its ``reach``.

    Non-core sets take the first slices and are compared with every slice. Core sets are compared
    only with the non-core slices.
    """
    in_core = col("root") == col("core")
    outer_slices = col("outer_slices")
    slice_columns = {
        "slice": when(in_core, outer_slices + col("slice")).otherwise(
            pmod(xxhash64("doc_id"), outer_slices)
        ),
        "reach": when(in_core, outer_slices).otherwise(outer_slices + col("slices")),
    }
    return materialize(
        _find_partially_joined_blocks(members, roots)
        .join(unresolved_blocks, "block")
        .withColumns(slice_columns)
    )


def _tiles(members: DataFrame, sets: DataFrame, partners: Column) -> DataFrame:
    """Join members to their full sets and replicate them to one tile per slice in ``partners``."""
    return (
        members.join(sets, ["doc_id", "digest", "n_shingles"])
        .withColumn("partner", explode(partners))
        .withColumns(
            {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
        )
        .select(
            "block", "low", "high", "slice", "doc_id", "copies", "earlier", "shingles"
        )
    )


def _join_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Return each linked set (``node``), its component's smallest id (``other``) and link count."""
    ids, row_indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    slices = tile["slice"].to_numpy()[row_indices]
    copies = tile["copies"].to_numpy()[row_indices]
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    build_side = np.flatnonzero(slices == low)
    probe_side = np.flatnonzero(slices == high)
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)

    if len(build_side) and len(probe_side):
        sets, earlier_blocks = (
            tile[name].to_numpy()[row_indices] for name in ("shingles", "earlier")
        )
        for node, matches in find_similar_sets(
            sets, earlier_blocks, build_side, probe_side, similarity
        ):
            matches = matches[matches > node] if low == high else matches
            link_counts[node] += copies[matches].sum()
            link_counts[matches] += copies[node]
            should_merge = np.zeros(len(ids), bool)
            should_merge[roots[matches]] = should_merge[roots[node]] = True
            roots[should_merge[roots]] = should_merge.argmax()
    return pa.table({"node": ids, "other": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _assign_digest_components(
    distinct_sets: DataFrame, forests: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``digest`` with at least one link."""
    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = link_counts.join(roots, "node", "left")
    groups = distinct_sets.join(
        nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "digest",
        coalesce("root", "doc_id").alias("component_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    return groups.filter(col("n_links") > 0)
