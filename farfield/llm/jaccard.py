"""Exact near-duplicate clustering: an n-gram Jaccard join using signature trees, then connected components.

Candidate sets are sorted so that similar ones are adjacent, and split into *tiles* of bounded size.
Every comparison is a traversal of two signature trees. The join runs in three steps:

1. Each tile is self-joined. A connected component within a tile is called a *cell*.
2. Each cell probes the tile of the largest cell that shares a prefix shingle with it. This merges
   a very large cluster of near-duplicates at a cost linear in its size.
3. Each cell probes every tile that could still contain a matching set from another component.

No edge between different components is missed, and the edges within a component are never enumerated.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.llm.arrays import from_binary, slices_by_weight
from farfield.llm.corpus import (
    deduplicate_documents,
    select_id_and_text,
    exclude_documents,
)
from farfield.llm.shingles import shingle_sets
from farfield.llm.signature_tree import (
    TokenSets,
    similar_pairs_between,
    similar_pairs_within,
)
from farfield.parameters import check_count, check_share
from farfield.plans.components import connected_components, merge_roots
from farfield.plans.joins import visit_groups
from farfield.plans.staging import (
    broadcast_if_nonempty,
    broadcast_if_small,
    materialize,
)

TILE_SHINGLES = 1 << 17
# Fixed weight added to each set's shingle count. It bounds the number of sets in a tile.
SET_OVERHEAD = 64
MEMBERS_SCHEMA = "doc_id bigint, n_shingles bigint, prefix array<bigint>, n_shared bigint, tile bigint, cell bigint, crowd bigint"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, identifying each connected component by its lowest id.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of 64-bit hashes
    of its distinct shingles of ``shingle_words`` words; a shorter document forms a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``threshold``, treated as an exact decimal.
    Null, empty and blank texts never match. See ``deduplicate_documents`` for null and duplicate ids.

    ``count_links`` adds each document's exact ``n_links``. Unlike computing the components, this requires
    comparing every pair of distinct near-duplicates, although the pairs are never stored.
    """
    check_count("shingle_words", shingle_words, minimum=1)
    check_share("threshold", threshold)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sets = materialize(
        shingle_sets(
            deduplicate_documents(select_id_and_text(docs)),
            shingle_words,
            exact_threshold,
        )
    )
    candidates = sets.filter(F.col("locality").isNotNull())
    members = materialize(_join_within_tiles(candidates, exact_threshold))
    components = _join_across_tiles(members, candidates, exact_threshold).select(
        F.col("doc_id").alias("original"), "component"
    )
    merged = broadcast_if_small(
        components.filter(F.col("component") != F.col("original"))
    )
    labelled = sets.select("doc_id", "n_shingles", "original").join(
        merged, "original", "left"
    )
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("component", "original").alias("component_id"),
    ]
    if count_links:
        return labelled.join(
            _count_links(sets, members, exact_threshold), "original"
        ).select(*columns, "n_links")
    return labelled.select(*columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each component of :func:`jaccard_components`, with all its columns."""
    docs = deduplicate_documents(docs)
    components = jaccard_components(docs, shingle_words, threshold)
    return exclude_documents(
        docs, components.filter(F.col("component_id") != F.col("doc_id"))
    )


def _join_within_tiles(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set a ``tile`` and a ``cell``, both identified by their lowest id, and the cell size (``crowd``)."""

    def self_join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in _split_into_tiles(batch):
                sets = _to_token_sets(tile)
                ids, nodes = np.unique(tile["doc_id"], return_inverse=True)
                roots = _find_roots(
                    len(ids),
                    (nodes[pairs] for pairs in similar_pairs_within(sets, threshold)),
                )[nodes]
                passthrough = {
                    name: tile[name] for name in ("doc_id", "n_shingles", "prefix")
                }
                assignments = {
                    "tile": np.full_like(ids, ids[0]),
                    "cell": ids[roots],
                    "crowd": np.bincount(roots)[roots],
                }
                yield pa.record_batch(
                    passthrough | {"n_shared": np.diff(sets.bounds)} | assignments
                )

    sort_keys = ["locality", "n_shingles", "doc_id"]
    return (
        candidates.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(self_join_tiles, MEMBERS_SCHEMA)
    )


def _join_across_tiles(
    members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Merge linked cells across tiles and return ``members`` with a ``component`` column."""
    postings = members.select("*", F.posexplode("prefix").alias("place", "shingle"))
    hubs = postings.groupBy("shingle").agg(
        F.max(F.struct("crowd", "cell", "tile")).alias("hub"),
        F.min("n_shingles").alias("smallest_holder"),
        (F.min("tile") != F.max("tile")).alias("spans_tiles"),
    )
    hubs = broadcast_if_nonempty(hubs.filter("spans_tiles").drop("spans_tiles"))
    if hubs is None:
        return members.withColumn("component", F.col("cell"))

    # Positional filter (Xiao et al., 2008): two sets can only overlap from their first common shingle onward.
    # This bounds the size of a matching set and prunes texts that only share a template.
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = F.floor(
        (F.col("n_shared") - F.col("place")) * (numerator + denominator) / numerator
    ) - F.col("n_shingles")
    postings = postings.join(hubs, "shingle").filter(
        max_match_size >= F.col("smallest_holder")
    )
    by_cell = postings.groupBy("shingle", "hub", "tile", "cell")
    postings = materialize(
        by_cell.agg(
            F.min("n_shingles").alias("smallest"), F.max(max_match_size).alias("reach")
        )
    )
    boundary_sets = members.join(
        broadcast_if_small(postings.select("cell").distinct()), "cell"
    )
    boundary_sets = candidates.join(
        broadcast_if_small(boundary_sets.select("doc_id", "tile", "cell")), "doc_id"
    )
    boundary_sets = materialize(
        boundary_sets.select("tile", "cell", "n_shingles", "shared")
    )

    hub_probes = postings.groupBy("cell", "tile").agg(
        F.max("hub")["tile"].alias("host")
    )
    edges = _link_cells_to_tiles(
        hub_probes.filter(F.col("host") != F.col("tile")), boundary_sets, threshold
    )
    components = _compute_components(edges)
    remaining_edges = _link_cells_to_tiles(
        _pending_cell_tile_pairs(postings, components), boundary_sets, threshold
    )
    if not remaining_edges.isEmpty():
        components = _compute_components(edges.union(remaining_edges))
    return _with_component(members, components, "cell", "component")


def _pending_cell_tile_pairs(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``cell, host`` pairs that could still merge components.

    For each shingle, cells in the same component as its largest cell are excluded from the probe side.
    """
    postings = _with_component(postings, components, "cell", "component")
    postings = _with_component(postings, components, "hub.cell", "main")
    in_hub_component = F.col("component") == F.col("main")
    target_tiles = postings.groupBy("shingle", F.col("tile").alias("host")).agg(
        F.bool_or(in_hub_component).alias("host_stays"),
        F.array(F.min("component"), F.max("component")).alias("host_components"),
        F.min("smallest").alias("host_smallest"),
        F.max("reach").alias("host_reach"),
    )
    return (
        postings.filter(~in_hub_component)
        .join(target_tiles, "shingle")
        .filter(
            (
                (F.col("host") < F.col("tile"))
                | (F.col("host_stays") & (F.col("host") != F.col("tile")))
            )
            & (F.col("host_components") != F.array("component", "component"))
            & (F.col("host_smallest") <= F.col("reach"))
            & (F.col("smallest") <= F.col("host_reach"))
        )
    )


def _link_cells_to_tiles(
    probes: DataFrame, boundary_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each ``cell`` with its ``host`` tile. Return just enough edges ``a, b`` to connect the matching cells."""

    def link_cells(probe_rows: pa.Table, build_rows: pa.Table) -> pa.Table:
        cells = np.union1d(probe_rows["cell"], build_rows["cell"])
        build_sets = _to_token_sets(build_rows)
        build_nodes = np.searchsorted(cells, build_rows["cell"])

        def iter_edges() -> Iterator[np.ndarray]:
            for probe_batch in _split_into_tiles(probe_rows.sort_by("cell")):
                probe_nodes = np.searchsorted(cells, probe_batch["cell"])
                for pairs in similar_pairs_between(
                    _to_token_sets(probe_batch), build_sets, threshold
                ):
                    yield np.column_stack(
                        [probe_nodes[pairs[:, 0]], build_nodes[pairs[:, 1]]]
                    )

        roots = cells[_find_roots(len(cells), iter_edges())]
        return pa.table({"a": cells, "b": roots}).filter(cells != roots)

    probe_df = boundary_sets.drop("tile").join(
        probes.select("cell", F.col("host").alias("tile")).distinct(), "cell"
    )
    return _probe_tiles(probe_df, boundary_sets, link_cells, "a bigint, b bigint")


def _count_links(sets: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``original, n_links``. Each set probes every tile that shares one of its prefix shingles."""

    def count_matches(probe_rows: pa.Table, build_rows: pa.Table) -> pa.Table:
        probe_ids = probe_rows["original"].to_numpy()
        build_ids = build_rows["original"].to_numpy()
        match_counts = np.zeros_like(probe_ids)
        copies = build_rows["copies"].to_numpy()
        for probe_idx, build_idx in (
            pairs.T
            for pairs in similar_pairs_between(
                _to_token_sets(probe_rows), _to_token_sets(build_rows), threshold
            )
        ):
            np.add.at(
                match_counts,
                probe_idx,
                copies[build_idx] * (probe_ids[probe_idx] != build_ids[build_idx]),
            )
        return pa.table({"original": probe_ids, "n_links": match_counts})

    copy_counts = materialize(
        sets.groupBy("original").agg(F.count("*").alias("copies"))
    )
    build_df = sets.join(members.select("doc_id", "tile"), "doc_id").join(
        copy_counts, "original"
    )
    build_df = materialize(
        build_df.select("tile", "original", "copies", "n_shingles", "shared")
    )
    postings = members.select(
        F.col("doc_id").alias("original"), "tile", F.explode("prefix").alias("shingle")
    )
    probes = postings.drop("tile").join(
        materialize(postings.drop("original").distinct()), "shingle"
    )
    probe_df = build_df.drop("tile").join(
        probes.select("original", "tile").distinct(), "original"
    )
    link_counts = _probe_tiles(
        probe_df, build_df, count_matches, "original bigint, n_links bigint"
    )
    link_counts = link_counts.union(copy_counts.select("original", F.col("copies") - 1))
    return broadcast_if_small(
        link_counts.groupBy("original").agg(F.sum("n_links").alias("n_links"))
    )


def _probe_tiles(
    probe_df: DataFrame, build_df: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    row_weight = (F.octet_length("shared") / 8 + SET_OVERHEAD) / TILE_SHINGLES
    return materialize(
        visit_groups(probe_df, build_df, ["tile"], func, schema, row_weight)
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(
        connected_components(edges.withColumn("locality", F.col("a")))
    )


def _with_component(
    rows: DataFrame, components: DataFrame, cell: str, name: str
) -> DataFrame:
    joined = rows.withColumn("node", F.col(cell)).join(
        components.toDF("node", name), "node", "left"
    )
    return joined.withColumn(name, F.coalesce(name, "node")).drop("node")


def _split_into_tiles(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    weights = pc.binary_length(rows["shared"]).to_numpy() // 8 + SET_OVERHEAD
    return (rows[tile_slice] for tile_slice in slices_by_weight(weights, TILE_SHINGLES))


def _to_token_sets(rows: pa.Table | pa.RecordBatch) -> TokenSets:
    return TokenSets(
        *from_binary(rows["shared"], np.uint64), rows["n_shingles"].to_numpy()
    )


def _find_roots(num_nodes: int, edge_batches: Iterable[np.ndarray]) -> np.ndarray:
    roots = np.arange(num_nodes)
    for edges in edge_batches:
        roots = merge_roots(roots, edges)
    return roots
