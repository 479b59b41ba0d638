"""Near-duplicate document detection using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are collapsed into one node, so any number of exact duplicates costs one row.
2. In each band bucket, every node is compared only with the centre, the node with the smallest id. These stars
   produce at most one candidate edge per node and band, and each edge is verified against the full shingle sets.
3. A star misses edges between two nodes that are both too dissimilar to its centre, so buckets that still span
   multiple components are searched for cross-component edges only. Parity bitmaps prune nearly all such pairs
   with no false negatives, and the few remaining nodes are compared on their full shingle sets.

The resulting components match an uncapped all-pairs comparison within each bucket, without materializing the pairs.
Large buckets are split into tiles of bounded size, which are distributed across tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from chartreach.llm.arrays import RaggedArray
from chartreach.llm.minhash import (
    JaccardSimilarity,
    fold_bitmap,
    compute_parity_bitmaps,
)
from chartreach.llm.texts import (
    as_struct,
    apply_text_udf,
    select_id_and_text,
    split_batches,
    make_unique_column_name,
)
from chartreach.operators.graphs import connected_components
from chartreach.operators.joins import join_lookup
from chartreach.operators.ranking import top_k_per_group
from chartreach.sources.scratch import (
    MeasuredTable,
    materialize,
    materialize_with_stats,
)

# Target number of shingles per block of a bucket. A tile holds two blocks.
BLOCK_SHINGLES = 500_000
# Added to each node's shingle count when sizing blocks, to bound the number of nodes per block.
NODE_OVERHEAD = 250

_FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]
# The version is a hash that distinguishes different texts with the same doc_id.
_NODE_KEY = ["doc_id", "version"]
_TILE_KEY = ["group", "first_block", "second_block"]
_TILE_ENTRY_COLUMNS = [*_TILE_KEY, *_NODE_KEY, "component", "n_shingles"]


class _Node(NamedTuple):
    """A node in a tile. ``values`` holds its parity bitmap when prefiltering, or its shingle set when verifying."""

    tile: tuple[int, int, int]
    doc_id: int
    version: int
    component: int
    n_shingles: int
    values: np.ndarray


_EdgeFinder = Callable[[Iterator[_Node], JaccardSimilarity], Iterator[tuple[int, int]]]


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in a connected component of near-duplicates, and that document is kept.
    Texts that are null or have no words never match. Neither do rows with a null ``doc_id``, which are kept
    with a null component. Rows that share a ``doc_id`` are treated as one document, with the edges of all its texts.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents).withColumn(
        "version", xxhash64("doc_id", "text")
    )
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    nodes, duplicate_edges = _collapse_exact_duplicates(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    )

    members = materialize(_get_bucket_members(nodes), "members")
    candidates = materialize(_load_candidates(texts, members, similarity), "candidates")
    star_edges = _verify_candidates(
        _build_star_tiles(members), candidates, similarity, _find_edges_to_centre
    )
    star_components = _compute_components(duplicate_edges.union(star_edges))

    filtered_tiles = _prefilter_by_bitmap(
        _build_cross_component_tiles(
            _relabel_components(members, star_components), block_shingles
        ),
        candidates,
        similarity,
    )
    merged_components = _compute_components(
        _verify_candidates(
            filtered_tiles, candidates, similarity, _find_edges_between_components
        )
    )

    singletons = sketches.selectExpr("doc_id", "n_shingles", "doc_id AS component")
    return _relabel_components(
        _relabel_components(singletons, star_components), merged_components
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` marks as kept, with all columns unchanged.

    Rows that share a ``doc_id`` are deduplicated to the one whose text sorts first. Rows with a null id are all kept.
    """
    kept_id_col, rank_col = (
        make_unique_column_name(documents.columns, name)
        for name in ("kept_id", "position")
    )
    kept_ids = (
        find_near_duplicate_groups(documents, similarity)
        .where("kept")
        .select(col("doc_id").alias(kept_id_col))
        .distinct()
    )
    unique_docs = top_k_per_group(
        documents.where("doc_id IS NOT NULL"), ["doc_id"], ["text"], 1, rank_col
    ).drop(rank_col)
    deduplicated = unique_docs.join(
        kept_ids, col("doc_id") == col(kept_id_col), "left_semi"
    )
    return deduplicated.union(documents.where("doc_id IS NULL"))


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingle_sets(chunk)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
        )
        fingerprint = dict(zip(_FINGERPRINT_COLUMNS, digests.reshape(-1, 2).T.copy()))
        return as_struct(
            {
                "n_shingles": shingle_sets.lengths,
                **fingerprint,
                "buckets": similarity.buckets(shingle_sets).to_lists(),
            }
        )

    schema = "n_shingles long, fingerprint_high long, fingerprint_low long, buckets array<long>"
    return texts.select(
        *_NODE_KEY, apply_text_udf(sketch_chunk, schema).alias("sketch")
    ).select(*_NODE_KEY, "sketch.*")


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one node per distinct shingle set, and edges from each node to the documents that share its set."""
    representative = F.min(struct(*_NODE_KEY, "n_shingles", "buckets")).alias("first")
    by_fingerprint = sketches.groupBy(*_FINGERPRINT_COLUMNS).agg(
        representative, count("*").alias("copies")
    )
    nodes = materialize(
        by_fingerprint.select(*_FINGERPRINT_COLUMNS, "first.*", "copies"), "nodes"
    )
    duplicated_nodes = nodes.where("copies > 1").selectExpr(
        *_FINGERPRINT_COLUMNS, "doc_id AS a"
    )
    edges = join_lookup(
        sketches.selectExpr(*_FINGERPRINT_COLUMNS, "doc_id AS b"),
        duplicated_nodes,
        _FINGERPRINT_COLUMNS,
        spread_by=["b"],
    )
    return nodes, edges.select("a", "b")


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with its centre and the number of blocks to split its star into.

    The centre is replicated to every block, so the square root keeps both replication and block size small.
    """
    entries = nodes.select(*_NODE_KEY, "n_shingles", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("nodes"),
        min_by("version", "doc_id").alias("centre"),
        ceil(sqrt(count("*")) / 2).alias("blocks"),
    )
    shared_buckets = bucket_stats.where("nodes > 1").drop("nodes")
    return join_lookup(
        entries, shared_buckets, ["bucket"], spread_by=_NODE_KEY
    ).withColumn("component", col("doc_id"))


def _load_candidates(
    texts: DataFrame, members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the text and parity bitmap of each node that shares a bucket, so later steps never rescan the corpus."""
    candidate_texts = join_lookup(
        texts, members.select(*_NODE_KEY).distinct(), _NODE_KEY, "left_semi"
    ).dropDuplicates(_NODE_KEY)
    bitmap = apply_text_udf(
        lambda chunk: compute_parity_bitmaps(
            similarity.shingle_sets(chunk)
        ).to_binary(),
        "binary",
    )
    return candidate_texts.withColumn("bitmap", bitmap)


def _build_star_tiles(members: DataFrame) -> DataFrame:
    """Group each centre with the distinct nodes of all its buckets, splitting large stars into multiple tiles."""
    stars = members.groupBy("centre", *_NODE_KEY, "component", "n_shingles").agg(
        F.max("blocks").alias("blocks")
    )
    is_centre = col("version") == col("centre")
    block_ids = when(is_centre, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_block_id("blocks"))
    )
    return stars.withColumn("first_block", explode(block_ids)).withColumns(
        {"group": col("centre"), "second_block": lit(0)}
    )


def _build_cross_component_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that cover every pair of nodes in the same bucket but different components.

    A bucket's largest component and its remaining nodes are hash-partitioned into separate blocks. Blocks of the
    largest component are never paired together, so the cost is the bucket size times the number of remaining nodes.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        _sum_node_weights().alias("weight")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        max_by("component", "weight").alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "other_blocks"
        ),
        ceil(F.max("weight") / block_shingles).alias("main_blocks"),
    )
    unresolved_members = join_lookup(
        members, bucket_stats.where("other_blocks > 0"), ["bucket"], spread_by=_NODE_KEY
    )

    in_main_component = col("component") == col("main")
    block_id = when(
        in_main_component, col("other_blocks") + _block_id("main_blocks")
    ).otherwise(_block_id("other_blocks"))
    n_partner_blocks = col("other_blocks") + when(in_main_component, 0).otherwise(
        col("main_blocks")
    )
    paired = unresolved_members.withColumn(
        "partner",
        explode(array_remove(sequence(lit(0), n_partner_blocks - 1), block_id)),
    )
    tile_key = (
        col("bucket"),
        least(block_id, "partner"),
        greatest(block_id, "partner"),
    )
    return paired.withColumns(dict(zip(_TILE_KEY, tile_key)))


def _sum_node_weights() -> Column:
    return F.sum(col("n_shingles") + NODE_OVERHEAD)


def _block_id(n_blocks_col: str) -> Column:
    return pmod("version", n_blocks_col)


def _prefilter_by_bitmap(
    tiles: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the nodes whose parity bitmaps do not rule out an edge to another component in the same tile."""

    def read_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[_Node]:
        for batch in batches:
            yield from _iter_nodes(
                batch,
                (
                    np.frombuffer(bitmap, np.uint64)
                    for bitmap in batch["bitmap"].to_pylist()
                ),
            )

    def filter_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        for tile, tile_nodes in groupby(read_nodes(batches), attrgetter("tile")):
            nodes = list(tile_nodes)
            is_candidate = np.zeros(len(nodes), bool)
            for centre, neighbours in _iter_candidate_stars(
                nodes, [node.values for node in nodes], similarity
            ):
                is_candidate[centre] = is_candidate[neighbours] = True
            for node in compress(nodes, is_candidate):
                yield *tile, node.doc_id, node.version, node.component, node.n_shingles

    return _map_to_longs(
        _join_and_sort_tiles(tiles, candidates, "bitmap"),
        filter_nodes,
        _TILE_ENTRY_COLUMNS,
    )


def _verify_candidates(
    tiles: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
    edge_finder: _EdgeFinder,
) -> DataFrame:
    """Apply ``edge_finder`` to each tile's full shingle sets and return the edges (``a``, ``b``) between components."""

    def read_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[_Node]:
        for chunk in split_batches(batches):
            yield from _iter_nodes(chunk, similarity.shingle_sets(chunk["text"]))

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile_nodes in groupby(read_nodes(batches), attrgetter("tile")):
            yield from edge_finder(tile_nodes, similarity)

    return _map_to_longs(
        _join_and_sort_tiles(tiles, candidates, "text"), find_edges, ["a", "b"]
    )


def _find_edges_to_centre(
    star: Iterator[_Node], similarity: JaccardSimilarity
) -> Iterator[tuple[int, int]]:
    centre = next(star)
    return (
        (centre.component, node.component)
        for node in star
        if similarity.links(centre.values, node.values)
    )


def _find_edges_between_components(
    tile: Iterator[_Node], similarity: JaccardSimilarity
) -> Iterator[tuple[int, int]]:
    """Yield one edge per merge of two components, so a tile always produces fewer edges than it has nodes."""
    nodes = list(tile)
    shingle_sets = RaggedArray.from_lengths(
        np.concatenate([node.values for node in nodes]),
        [node.n_shingles for node in nodes],
    )
    labels = np.array([node.component for node in nodes])
    for centre, neighbours in _iter_candidate_stars(
        nodes, list(compute_parity_bitmaps(shingle_sets)), similarity
    ):
        for neighbour in neighbours[labels[neighbours] != labels[centre]]:
            if labels[neighbour] != labels[centre] and similarity.links(
                nodes[centre].values, nodes[neighbour].values
            ):
                labels[labels == labels[neighbour]] = labels[centre]
                yield nodes[centre].component, nodes[neighbour].component


def _iter_candidate_stars(
    nodes: list[_Node], bitmaps: list[np.ndarray], similarity: JaccardSimilarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each centre's index with the indices of the nodes that pass the bitmap filter against it.

    Components are ordered by size, then id, and each node is compared only with nodes in later components.
    """
    component_sizes = Counter(node.component for node in nodes)
    order = sorted(
        range(len(nodes)),
        key=lambda i: (component_sizes[nodes[i].component], nodes[i].component),
    )
    end_offsets = {nodes[i].component: rank + 1 for rank, i in enumerate(order)}
    n_words = min(map(len, bitmaps))
    folded = np.array([fold_bitmap(bitmaps[i], n_words) for i in order]).T.copy()
    shingle_counts = np.array([nodes[i].n_shingles for i in order])
    node_indices = np.array(order)
    for rank, centre in enumerate(order[: len(nodes) - max(component_sizes.values())]):
        later_components = slice(end_offsets[nodes[centre].component], None)
        hamming_distances = np.bitwise_count(
            folded[:, later_components] ^ folded[:, rank, None]
        ).sum(axis=0, dtype=np.int64)
        if (
            is_candidate := similarity.tolerates(
                hamming_distances,
                shingle_counts[later_components] + shingle_counts[rank],
            )
        ).any():
            yield centre, node_indices[later_components][is_candidate]


def _join_and_sort_tiles(
    tiles: DataFrame, candidates: DataFrame, payload_col: str
) -> DataFrame:
    """Join each node to its text or bitmap, then partition and sort by tile. A star's centre sorts first."""
    entries = tiles.select(*_TILE_ENTRY_COLUMNS).join(
        candidates.select(*_NODE_KEY, payload_col), _NODE_KEY
    )
    return entries.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, col("version") != col("group"), *_NODE_KEY
    )


def _iter_nodes(batch: pa.RecordBatch, values: Iterable[np.ndarray]) -> Iterator[_Node]:
    columns = [batch[name].to_numpy().tolist() for name in _TILE_ENTRY_COLUMNS]
    return map(
        _Node, zip(*columns[: len(_TILE_KEY)]), *columns[len(_TILE_KEY) :], values
    )


def _map_to_longs(
    df: DataFrame,
    map_func: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[int, ...]]],
    output_columns: list[str],
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map_func(batches)
        while batch_rows := list(islice(results, 10_000)):
            yield pa.record_batch(
                list(np.array(batch_rows, np.int64).T.copy()), output_columns
            )

    return df.mapInArrow(
        map_partition, ", ".join(f"`{name}` long" for name in output_columns)
    )


def _compute_components(edges: DataFrame) -> MeasuredTable:
    merged = connected_components(edges).where("node != component")
    return materialize_with_stats(
        merged.selectExpr("node AS component", "component AS merged_into"), "components"
    )


def _relabel_components(df: DataFrame, components: MeasuredTable) -> DataFrame:
    joined = join_lookup(df, components, ["component"], "left", ["doc_id"])
    return joined.withColumn("component", coalesce("merged_into", "component")).drop(
        "merged_into"
    )
