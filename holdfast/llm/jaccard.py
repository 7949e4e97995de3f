"""Exact Jaccard similarity self-join on documents' word shingles, using count-vector R-trees.

1. Deduplication: documents with identical shingle sets collapse into one node, so duplicates add no further work.
2. Prefix filtering: a tree over the whole corpus would not fit in one task, so nodes are partitioned into blocks. With
   shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Each node is
   assigned to the blocks of its prefix shingles, and shingles with the same first holder (the first document
   containing them) share a block. Most nodes are assigned to no block.
3. Positional filtering: a set's remaining suffix bounds its overlap, and therefore the size of its matches. A node is
   in its block's core if it can match a set of its own size, which holds for the smaller node of every link. The other
   nodes (the fringe) are compared only with the core, and are pruned if no core node has a compatible size. This
   eliminates texts that only share a template.
4. Verification: large blocks are split into pages, and each task processes a pair of pages (a tile). It indexes them
   in R-trees, joins the trees and verifies the candidate pairs. It returns a link count and a root per node, never the
   pairs themselves.
5. Clustering: the roots are merged into connected components.

Counting all links requires comparing every pair of pages that could contain one. Computing only the components skips
pairs that are already connected, so its cost is linear in the size of a densely linked group.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.functions.columns import sum_or_zero
from holdfast.llm.arrays import RaggedArray, mix64, to_struct_array
from holdfast.llm.components import connected_components, local_connected_components
from holdfast.llm.frames import (
    join_lookup_table,
    filter_by_keys,
    temp_column_name,
    with_struct_fields,
    with_group_totals,
)
from holdfast.llm.rtree import (
    find_candidate_pairs,
    intersection_sizes,
    meets_jaccard_threshold,
)
from holdfast.llm.shared_shingles import BucketConfig, find_shared_shingles
from holdfast.llm.text import shingle_sets, make_text_udf
from holdfast.runtime import materialize

# Minimum fanout of the tree used to connect a block's pages in the first pass.
_PAGE_FANOUT = 16

# A block's pages hold four kinds of nodes, in this order. A pair is compared if at least one node is open and at least
# one is in the core, so each kind is compared with a contiguous, inclusive range of kinds: (first, last).
_MEMBER_KINDS = _SETTLED_FRINGE, _SETTLED_CORE, _OPEN_CORE, _OPEN_FRINGE = range(4)
_CANDIDATE_KIND_RANGES = {
    _SETTLED_FRINGE: (_OPEN_CORE, _OPEN_CORE),
    _SETTLED_CORE: (_OPEN_CORE, _OPEN_FRINGE),
    _OPEN_CORE: (_SETTLED_FRINGE, _OPEN_FRINGE),
    _OPEN_FRINGE: (_SETTLED_CORE, _OPEN_CORE),
}

_MEMBER_COLUMNS = ("block", "node", "n_shingles", "n_docs", "is_core")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two documents are linked if their Jaccard similarity is at least `percent` percent.

    The page and bucket settings only affect task size: a page holds about `sets_per_page` sets or `shingles_per_page`
    shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    sets_per_page: int = 512
    shingles_per_page: int = 250_000
    buckets: BucketConfig = BucketConfig()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise SettingsError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    A document's shingle set is its distinct word n-grams, with ASCII letters lowercased; a text shorter than the
    shingle size is a single shingle. Null or wordless text has an empty set and no links. `component_id` is the
    smallest `doc_id` in the document's connected component, and `n_links` counts the documents linked to it directly.

    Rows with the same ID and text are deduplicated into one output row. Rows with the same ID but different texts are
    separate documents. Null IDs are linked like any other, but `component_id` is null only if the component has no
    non-null ID. Texts are never truncated, extra columns are ignored, and empty input returns no rows.
    """
    return _run_similarity_join(docs, similarity, _find_all_links).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the same rows as `jaccard_join` without `n_links`, whose cost is quadratic in the group size."""
    return _run_similarity_join(docs, similarity, _find_spanning_links).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each `jaccard_join` component.

    Documents without words have no links, so all are kept. Duplicate rows are reduced to one. Columns are unchanged.
    """
    duplicates = materialize(
        _run_similarity_join(docs, similarity, _find_spanning_links).where(
            "n_links > 0 OR n_rows > 1"
        )
    )
    canonical_key = F.min_by(
        "row_key", F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    )
    canonical_rows = (
        duplicates.groupBy(F.coalesce("component", "row_key"))
        .agg(canonical_key.alias("row_key"))
        .select("row_key")
    )
    key_col = temp_column_name("key")
    keep_col = temp_column_name("stays")
    keep_flags = duplicates.join(
        canonical_rows.withColumn(keep_col, F.lit(True)), "row_key", "left"
    ).fillna({keep_col: False})
    # The lookup only needs rows to drop or deduplicate; all other rows pass through unchanged.
    affected_rows = keep_flags.where(~F.col(keep_col) | (F.col("n_rows") > 1))
    keep_flags = materialize(
        affected_rows.select(F.col("row_key").alias(key_col), keep_col)
    )
    flagged_docs = join_lookup_table(
        docs.withColumn(key_col, _row_key()), keep_flags, key_col, salt_by=[key_col]
    )
    deduplicated = flagged_docs.where(F.isnull(keep_col))
    if not keep_flags.where(keep_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.where(keep_col).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col)


def _run_similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig,
    find_links: Callable[[DataFrame, DataFrame, SimilarityConfig], DataFrame],
) -> DataFrame:
    rows = docs.select("doc_id", "text", _row_key().alias("row_key"))
    documents = _summarize_documents(rows, similarity.shingle_words)
    n_documents, n_ids, n_shingles = documents.agg(
        F.count("*"),
        F.count_distinct("doc_id"),
        sum_or_zero(F.col("n_shingles") * F.col("n_rows")),
    ).first()
    # IDs are the most compact document key, but can only be used if they are unique and non-null.
    doc_key = (
        F.col("doc_id").cast("bigint")
        if n_ids == n_documents
        else F.xxhash64("row_key")
    ).alias("holder")
    texts = rows.select(doc_key, "text")

    by_digest = (
        documents.where("n_shingles > 0")
        .select("*", doc_key)
        .groupBy("digest", "n_shingles")
    )
    nodes = materialize(
        by_digest.agg(
            F.min("holder").alias("node"),
            F.min_by("n_rows", "holder").alias("n_rows"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_docs"),
        )
    )
    shared_shingles = find_shared_shingles(
        texts, similarity.shingle_words, n_shingles, similarity.buckets
    )
    paged = materialize(
        _assign_pages(
            _assign_blocks(nodes, shared_shingles, similarity), F.lit(True), similarity
        )
    )
    links = find_links(texts, paged, similarity)

    components = materialize(_summarize_components(nodes, links))
    joined = join_lookup_table(
        documents, components, "digest", salt_by=["row_key"]
    ).fillna({"n_links": 0})
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _row_key() -> Column:
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64(F.isnull("text"), "text")))


def _summarize_documents(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct row with its shingle set's size and digest, and its occurrence count `n_rows`."""

    def summarize_batch(texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, shingle_words)
        hash_sums = np.column_stack(
            [
                shingles.reduce(np.add),
                shingles.holding(mix64(shingles.values)).reduce(np.add),
            ]
        )
        return to_struct_array(
            n_shingles=shingles.sizes,
            digest=pa.array([row.tobytes() for row in hash_sums], pa.binary()),
        )

    summary = make_text_udf(
        summarize_batch, "struct<n_shingles: bigint, digest: binary>"
    )("text")
    by_document = with_struct_fields(rows, summary).groupBy(
        "doc_id", "row_key", "n_shingles", "digest"
    )
    return materialize(by_document.agg(F.count("*").alias("n_rows")))


def _assign_blocks(
    nodes: DataFrame, shared_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign candidate nodes to blocks, returning one row per node and `block` with an `is_core` flag.

    In both sets of a similar pair, the rarest common shingle sorts before all other common shingles. It therefore
    belongs to a shingle class whose suffix covers at least `percent` of the set, and both nodes are assigned to the
    block of that class's pivot. `room` is the size of the largest set a node could match by sharing its entire suffix.
    """
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), F.desc("pivot")
    )
    shingle_classes = shared_shingles.withColumnRenamed("holder", "node").join(
        nodes, "node"
    )
    prefix_classes = shingle_classes.withColumn(
        "remaining", F.sum("n").over(suffix_window)
    ).where(
        100 * F.col("remaining")
        >= similarity.percent * F.col("n_shingles") * F.col("n_rows")
    )
    size = F.col("n_shingles")
    percent = similarity.percent
    max_match_size = (
        F.expr(f"({100 + percent} * remaining) DIV ({percent} * n_rows)") - size
    )
    by_block = prefix_classes.groupBy(
        F.col("pivot").alias("block"), "node", "n_shingles", "n_docs"
    )
    members = materialize(by_block.agg(F.max(max_match_size).alias("room")))

    is_core = F.col("room") >= size
    core_bounds = {
        "least_size": (F.min, F.when(is_core, size)),
        "most_room": (F.max, F.when(is_core, F.col("room"))),
    }
    with_bounds = with_group_totals(
        members,
        "block",
        ["node"],
        n_sets=(F.sum, F.lit(1)),
        load=(F.sum, size),
        **core_bounds,
    )
    candidates = with_bounds.where(
        "n_sets > 1 AND room >= least_size AND n_shingles <= most_room"
    )
    # Treat a single-page block as all core: separating its fringe would only shuffle the core twice.
    is_single_page = _page_count("n_sets", "load", similarity) == 1
    return materialize(
        candidates.withColumn("is_core", is_core | is_single_page).select(
            *_MEMBER_COLUMNS
        )
    )


def _assign_pages(
    members: DataFrame, is_open: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each member a `page` out of its block's `n_pages`, and a candidate page range `first_met` to `last_met`.

    Settled (non-open) members are already connected to each other. Members with no candidates are dropped. If all
    members are open, a page tree with fanout `n_children` has only core pages as parents.
    """
    is_core, kind = F.col("is_core"), F.col("kind")
    open_kind = F.when(is_core, _OPEN_CORE).otherwise(_OPEN_FRINGE)
    member_kind = (
        F.when(is_open, open_kind)
        .when(is_core, _SETTLED_CORE)
        .otherwise(_SETTLED_FRINGE)
    )
    totals = {
        f"{name}_{kind_id}": (F.sum, F.when(kind == kind_id, amount).otherwise(0))
        for kind_id in _MEMBER_KINDS
        for name, amount in (("n_sets", F.lit(1)), ("load", F.col("n_shingles")))
    }
    with_totals = with_group_totals(
        members.select(*_MEMBER_COLUMNS, member_kind.alias("kind")),
        "block",
        ["node"],
        **totals,
    )
    page_counts = [
        _page_count(f"n_sets_{kind_id}", f"load_{kind_id}", similarity)
        for kind_id in _MEMBER_KINDS
    ]
    with_offsets = with_totals.withColumn(
        "starts", F.array(*accumulate(page_counts, initial=F.lit(0)))
    )

    offsets = F.col("starts")
    n_pages = F.col("starts")[len(_MEMBER_KINDS)]
    n_children = F.greatest(
        F.ceil(F.try_divide(n_pages, page_counts[_OPEN_CORE])), F.lit(_PAGE_FANOUT)
    )
    paged = with_offsets.where(
        sum(F.col(f"n_sets_{kind_id}") for kind_id in _MEMBER_KINDS) > 1
    ).select(
        *_MEMBER_COLUMNS,
        (
            offsets[kind]
            + F.pmod(F.xxhash64("node"), offsets[kind + 1] - offsets[kind])
        ).alias("page"),
        F.array(*(offsets[first] for first, _ in _CANDIDATE_KIND_RANGES.values()))[
            kind
        ].alias("first_met"),
        F.array(
            *(offsets[last + 1] - 1 for _, last in _CANDIDATE_KIND_RANGES.values())
        )[kind].alias("last_met"),
        n_pages.alias("n_pages"),
        n_children.alias("n_children"),
    )
    return paged.where("first_met <= last_met")


def _page_count(
    n_sets_col: str, n_shingles_col: str, similarity: SimilarityConfig
) -> Column:
    """Return the number of pages needed for the given set count and total shingle count."""
    fractional_pages = F.greatest(
        F.col(n_sets_col) / similarity.sets_per_page,
        F.col(n_shingles_col) / similarity.shingles_per_page,
    )
    return F.least(F.ceil(fractional_pages), n_sets_col)


def _find_all_links(
    texts: DataFrame, paged: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each node with every page in its candidate range."""
    return _link_page_pairs(
        texts, paged, F.sequence("first_met", "last_met"), similarity
    )


def _find_spanning_links(
    texts: DataFrame, paged: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find enough links to produce the same components as `_find_all_links`.

    The resulting `n_links` is not an exact count; it only indicates whether a node is linked.

    The first pass compares each page with itself, its parent and its children, which connects most of a near-duplicate
    group. Any link that could still merge two components has an endpoint outside its block's largest component, so
    only those nodes stay open when pages are reassigned for the second pass.
    """
    page = F.col("page")
    n_children = F.col("n_children")
    child_pages = F.sequence(n_children * page + 1, n_children * (page + 1))
    neighbor_pages = F.concat(
        F.array(F.floor((page - 1) / n_children), page), child_pages
    )
    first_pass_pages = F.filter(
        neighbor_pages,
        lambda other: other.between(F.col("first_met"), F.col("last_met")),
    )
    links = _link_page_pairs(texts, paged, first_pass_pages, similarity)
    pending = paged.where("n_pages > 2")
    if pending.isEmpty():
        return links

    roots = connected_components(links)
    members = materialize(_with_roots(pending.select(*_MEMBER_COLUMNS), roots))
    component_sizes = members.groupBy("block", "root").count()
    largest_roots = materialize(
        component_sizes.groupBy("block").agg(
            F.max(F.struct("count", "root"))["root"].alias("largest")
        )
    )
    is_open = F.col("root") != F.col("largest")
    repaged = materialize(
        _assign_pages(
            join_lookup_table(members, largest_roots, "block", salt_by=["node"]),
            is_open,
            similarity,
        )
    )
    resolved_links = _with_roots(links.drop("root"), roots)
    return (
        resolved_links
        if repaged.isEmpty()
        else resolved_links.unionByName(_find_all_links(texts, repaged, similarity))
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _link_page_pairs(
    texts: DataFrame,
    paged: DataFrame,
    candidate_pages: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return one row per tile and linked `node`, with its `root` (smallest reachable node) and `n_links` in that tile.

    `candidate_pages` is an array expression over the columns of `paged` that lists the pages to compare a node with.
    """
    blocks = F.collect_list(
        F.struct("block", "is_core", "page", "first_met", "last_met", "n_children")
    ).alias("blocks")
    assignments = materialize(paged.groupBy("node", "n_docs").agg(blocks))
    candidate_texts = filter_by_keys(
        texts.withColumnRenamed("holder", "node"), assignments.select("node")
    )
    block_texts = (
        candidate_texts.distinct()
        .join(assignments, "node")
        .select("*", F.inline("blocks"))
    )
    earlier_blocks = F.filter("blocks", lambda other: other["block"] < F.col("block"))
    exploded = block_texts.select(
        "node",
        "n_docs",
        "text",
        "block",
        "page",
        earlier_blocks["block"].alias("earlier_blocks"),
        F.filter(earlier_blocks, lambda other: ~other["is_core"])["block"].alias(
            "earlier_fringes"
        ),
        F.explode(candidate_pages).alias("partner"),
    )
    tiles = exploded.withColumns(
        {"low": F.least("page", "partner"), "high": F.greatest("page", "partner")}
    )
    links = tiles.groupBy("block", "low", "high").applyInArrow(
        lambda tile: _link_tile(tile, similarity),
        "node bigint, root bigint, n_links bigint",
    )
    return materialize(links)


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, n_docs, pages, partner_pages = (
        tile[name].to_numpy() for name in ("node", "n_docs", "page", "partner")
    )
    shingles = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
    left, right = find_candidate_pairs(
        shingles,
        None if pages[0] == partner_pages[0] else pages < partner_pages,
        similarity.percent,
    )

    # If a pair is compared in several blocks, keep it only in the first so that its link is counted once.
    n_shared_blocks, n_shared_fringes = (
        intersection_sizes(RaggedArray.from_arrow(tile[name]), left, right)
        for name in ("earlier_blocks", "earlier_fringes")
    )
    is_first_block = n_shared_blocks == n_shared_fringes
    left, right = left[is_first_block], right[is_first_block]
    is_match = meets_jaccard_threshold(
        intersection_sizes(shingles, left, right),
        shingles.sizes[left] + shingles.sizes[right],
        similarity.percent,
    )
    left, right = left[is_match], right[is_match]

    n_links = np.bincount(left, n_docs[right], len(nodes)) + np.bincount(
        right, n_docs[left], len(nodes)
    )
    roots = nodes[local_connected_components(len(nodes), left, right)]
    return pa.table(
        {"node": nodes, "root": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def _summarize_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `component`, `component_id` and per-document `n_links` for each `digest` with duplicates or links."""
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = nodes.join(degrees, "node", "left").join(
        connected_components(links), "node", "left"
    )
    n_links = F.col("n_docs") - 1 + F.coalesce("n_links", F.lit(0))
    with_roots = joined.select(
        "digest",
        "first_id",
        F.coalesce("root", "node").alias("root"),
        n_links.alias("n_links"),
    )
    members = materialize(with_roots.where("n_links > 0"))
    with_component_ids = with_group_totals(
        members, "root", ["digest"], component_id=(F.min, "first_id")
    )
    return with_component_ids.select(
        "digest", F.hex("root").alias("component"), "component_id", "n_links"
    )
