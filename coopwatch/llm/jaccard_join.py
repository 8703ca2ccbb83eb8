"""Exact clustering of documents by the Jaccard similarity of their word shingles, using PartEnum.

1. Texts that share too few signatures with the rest of the corpus cannot match and are pruned. The remaining texts
   are deduplicated and stored as the *nodes* of the graph.
2. The most central node with each shared signature becomes its *pivot*. The nodes of all signatures with the same
   pivot form a *neighbourhood*, and every similar pair falls within some neighbourhood.
3. Each node is compared with one pivot. This connects most near-duplicate clusters at a cost linear in their size.
4. If a neighbourhood still spans several components, the nodes outside the largest one are compared with all other
   members, in tiles of bounded size that return only spanning edges. In a large neighbourhood they are first compared
   with a single tile of random members, which lets most of them skip the remaining comparisons.
5. All pairs within a component are compared only if link counts are requested, again in tiles, which return counts.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopwatch.llm.arrays import (
    Ragged,
    TokenizedWords,
    lengths_to_bounds,
    chunk_batches,
    lower_ascii,
    concat_ranges,
    text_slices,
    window_hashes,
    window_starts,
)
from coopwatch.llm.components import connected_components
from coopwatch.llm.frames import (
    ROW_STRUCT,
    store,
    text_or_empty,
    total,
    unwrap_columns,
    wrap_columns,
)
from coopwatch.llm.partenum import PartEnum
from coopwatch.llm.shared_features import Features, count_shared_features
from coopwatch.operators.joins import Lookup
from coopwatch.runtime import materialize, materialize_with_metrics

_BAND_BITS = 8
_BYTES_PER_SIGNATURE = 12


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 500_000,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in each connected component of similar documents.

    Each document is represented by its distinct shingles of ``shingle_words`` words, after lower-casing A-Z and
    splitting on ASCII whitespace; shorter texts yield one shingle. Shingles are compared by 64-bit hash. Two documents
    are similar if their Jaccard similarity is at least ``threshold``, and no such pair is missed.

    ``count_links`` also adds ``n_links``, the number of other rows similar to each row. The cost is quadratic in the
    number of distinct texts in a cluster, but is distributed over tasks of bounded size.

    A null or blank text has no shingles and matches nothing. Each row is matched on its own text, even if several rows
    share an id. A row without an id gets its cluster's id, which is null if no member has one.
    """
    clustered = _assign_clusters(
        docs, _Similarity.of(shingle_words, threshold), tile_shingles, count_links
    )
    n_shingles = _count_shingles(text_or_empty(f"{ROW_STRUCT}.text"), shingle_words)
    count_columns = {"n_links": F.coalesce("n_links", F.lit(0))} if count_links else {}
    return unwrap_columns(
        clustered,
        n_shingles=n_shingles,
        component_id=F.coalesce("component_id", f"{ROW_STRUCT}.doc_id"),
        **count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_by_jaccard` cluster, only once if it is duplicated.

    Rows without words belong to no cluster and are all kept.
    """
    clustered = _assign_clusters(
        docs, _Similarity.of(shingle_words, threshold), tile_shingles
    )
    clustered = store(
        clustered.filter(f"component IS NULL OR component_id <=> {ROW_STRUCT}.doc_id"),
        "kept",
    )
    tie_break = F.struct("digest", F.xxhash64(F.to_json(ROW_STRUCT)))
    representatives = (
        clustered.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min_by(ROW_STRUCT, tie_break).alias(ROW_STRUCT))
    )
    return unwrap_columns(
        clustered.filter("component IS NULL")
        .select(ROW_STRUCT)
        .union(representatives.select(ROW_STRUCT))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order."""
    words = TokenizedWords(lower_ascii(Ragged.of_bytes(texts)))
    n_words = np.diff(words.bounds)
    padded_bounds = lengths_to_bounds(
        np.where(n_words > 0, np.maximum(n_words, shingle_words), 0)
    )
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], n_words)] = words.hashes()

    starts = window_starts(padded_bounds, shingle_words)
    shingles = Ragged(
        window_hashes(padded, shingle_words)[starts],
        np.searchsorted(starts, padded_bounds),
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.ones(len(starts) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.bounds] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return Ragged(
        shingles.values[distinct_indices],
        np.searchsorted(distinct_indices, shingles.bounds),
    )


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    scheme: PartEnum

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "_Similarity":
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )
        return cls(
            shingle_words, PartEnum(Fraction(threshold).limit_denominator(10_000))
        )

    def sets(self, batch: pa.RecordBatch) -> Ragged:
        return shingle_sets(batch["text"], self.shingle_words)

    def is_reached(self, overlap, summed_sizes):
        """Check whether two sets' ``overlap`` meets the threshold, using integer arithmetic on columns or arrays."""
        threshold = self.scheme.threshold
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= summed_sizes * threshold.numerator
        )

    def matches(self, band: Column) -> Column:
        return F.get(F.lit(self.scheme.matches.tolist()), band.cast("int"))


def _count_shingles(text: Column, shingle_words: int) -> Column:
    def compute_set_sizes(texts: pa.Array) -> pa.Array:
        sizes_per_chunk = [
            shingle_sets(texts[row_slice], shingle_words).lengths
            for row_slice in text_slices(texts)
        ]
        return pa.array(np.concatenate(sizes_per_chunk))

    return F.arrow_udf(compute_set_sizes, "long")(text)


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 224))


def _assign_clusters(
    docs: DataFrame,
    similarity: _Similarity,
    tile_shingles: int,
    count_links: bool = False,
) -> DataFrame:
    """Return the wrapped documents with ``component`` and ``component_id``, which are null for most singletons."""
    texts = _candidate_texts(docs, similarity)
    nodes = _find_candidate_nodes(texts, similarity)
    members = _build_neighbourhoods(texts, nodes, similarity)

    best_pivots = (
        members.filter("node != pivot")
        .groupBy("node")
        .agg(F.expr("max_by(pivot, (votes, pivot)) AS arena"))
    )
    pivot_groups = best_pivots.selectExpr(
        "arena", "explode(array(arena, node)) AS node"
    ).distinct()
    pivot_groups = pivot_groups.selectExpr(
        "arena", "node", "node AS component", "node = arena AS is_stray"
    )
    components = connected_components(
        _verify_candidates(
            _Arenas.of(pivot_groups, nodes, tile_shingles).all_tiles(),
            texts,
            similarity,
        )
    )

    def find_unresolved_groups() -> _Arenas:
        return _Arenas.of(
            _merge_unresolved_neighbourhoods(members, nodes, components, similarity),
            nodes,
            tile_shingles,
        )

    def merge_components(tiles: DataFrame) -> Lookup:
        return connected_components(
            _verify_candidates(tiles, texts, similarity).union(components.table)
        )

    unresolved_groups = find_unresolved_groups()
    if unresolved_groups.is_crowded:
        components = merge_components(unresolved_groups.one_tile_each())
        unresolved_groups = find_unresolved_groups()
    if unresolved_groups.grids.size:
        components = merge_components(unresolved_groups.all_tiles())

    labelled = _with_component(texts.select("node", "digest", "first_id"), components)
    component_ids = Lookup.of(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
    clusters = component_ids.join(labelled).select(
        "digest", "component", "component_id"
    )
    if count_links:
        component_members = components.table.selectExpr(
            "component AS arena", "node", "true AS is_stray"
        )
        tiles = _Arenas.of(component_members, nodes, tile_shingles).all_tiles()
        clusters = clusters.join(_count_links(tiles, texts, similarity), "digest")
    return Lookup.of(clusters, ["digest"]).join_sparse(
        wrap_columns(docs, digest=_text_digest()), "left"
    )


def _with_component(df: DataFrame, components: Lookup) -> DataFrame:
    return components.join(df, "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _candidate_texts(docs: DataFrame, similarity: _Similarity) -> DataFrame:
    """Store and return the distinct texts that share enough signatures with other rows to possibly match."""

    def extract_signatures(batch: pa.RecordBatch) -> Features:
        signatures = similarity.scheme.signatures(similarity.sets(batch))
        return (
            batch["text_key"].to_numpy()[signatures.rows] << _BAND_BITS
            | signatures.bands,
            signatures.values,
        )

    text = text_or_empty()
    keyed = docs.select(
        "doc_id",
        text.alias("text"),
        F.shiftright(F.xxhash64(text), _BAND_BITS).alias("text_key"),
    )
    n_signatures = total(keyed, F.octet_length("text")) / _BYTES_PER_SIGNATURE
    shared_counts = count_shared_features(
        keyed.drop("doc_id"), extract_signatures, n_signatures
    )
    candidates = shared_counts.filter(
        F.col("n_shared") >= similarity.matches(F.pmod("owner", F.lit(1 << _BAND_BITS)))
    )
    candidate_keys = Lookup.of(
        candidates.select(
            F.shiftright("owner", _BAND_BITS).alias("text_key")
        ).distinct(),
        ["text_key"],
    )

    by_digest = candidate_keys.join_sparse(keyed, "left_semi").groupBy(
        _text_digest().alias("digest")
    )
    deduplicated = by_digest.agg(
        *map(
            F.expr,
            ["min(doc_id) AS first_id", "count(*) AS copies", "first(text) AS text"],
        )
    )
    with_sizes = deduplicated.withColumn(
        "size", _count_shingles(F.col("text"), similarity.shingle_words)
    )
    return store(
        with_sizes.withColumn("node", F.monotonically_increasing_id()), "texts"
    ).filter("size > 0")


def _find_candidate_nodes(texts: DataFrame, similarity: _Similarity) -> Lookup:
    """Return ``size`` and ``n_shared`` (shingles also found in other nodes) for nodes that could meet the threshold.

    This prunes pages built from the same template, which share many signatures even though no two are similar.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Features:
        sets = similarity.sets(batch)
        return np.repeat(batch["node"].to_numpy(), sets.lengths), sets.values

    shared_counts = count_shared_features(
        texts.select("node", "text"), extract_shingles, total(texts, F.col("size"))
    )
    nodes = texts.select("node", "size").join(
        shared_counts.withColumnRenamed("owner", "node"), "node"
    )
    return Lookup.of(
        nodes.filter(
            similarity.is_reached(F.col("n_shared"), F.expr("size + n_shared"))
        ),
        ["node"],
    )


def _build_neighbourhoods(
    texts: DataFrame, nodes: Lookup, similarity: _Similarity
) -> DataFrame:
    """Return ``pivot``, ``node`` and ``votes``, the number of signatures that assign the node to that pivot."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            signatures = similarity.scheme.signatures(similarity.sets(batch))
            source_nodes = batch.select(["node", "rank"]).take(signatures.rows)
            columns = [
                *source_nodes.columns,
                signatures.bands,
                signatures.values.view(np.int64),
            ]
            yield pa.record_batch(columns, names=["node", "rank", "band", "signature"])

    # The most central node in a group is the one with the lowest fraction of unshared shingles.
    rank = "shiftleft(1024 * (size - n_shared) div size, 48) + shiftrightunsigned(xxhash64(digest), 16) AS rank"
    ranked = nodes.join(texts.drop("size")).selectExpr("node", rank, "text")
    postings = store(
        ranked.mapInArrow(
            build_postings, "node long, rank long, band long, signature long"
        ),
        "signatures",
    )
    pivots = postings.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min_by("node", "rank").alias("pivot")
    )
    shared_postings = Lookup.of(pivots.filter("holders > 1"), ["signature"]).join(
        postings.drop("rank")
    )

    # Prefix filtering: similar sets share several signatures but only the rarest is needed, so drop the most frequent.
    frequency_rank = F.row_number().over(
        Window.partitionBy("node", "band").orderBy(F.desc("holders"), "signature")
    )
    flagged = shared_postings.repartition("node").withColumn(
        "is_needed", frequency_rank >= similarity.matches(F.col("band"))
    )
    return materialize(
        flagged.filter("is_needed")
        .groupBy("node", "pivot")
        .agg(F.count("*").alias("votes"))
    )


def _merge_unresolved_neighbourhoods(
    members: DataFrame, nodes: Lookup, components: Lookup, similarity: _Similarity
) -> DataFrame:
    """Merge neighbourhoods that span several components into comparison groups (``arena``) by largest component."""
    with_sizes = nodes.join(members)
    min_sizes = Lookup.of(
        with_sizes.groupBy("pivot").agg(F.min("size").alias("smallest")), ["pivot"]
    )
    candidates = min_sizes.join(with_sizes).filter(
        similarity.is_reached(F.col("n_shared"), F.expr("size + smallest"))
    )
    candidates = materialize(
        _with_component(candidates.select("pivot", "node"), components)
    )
    counts_by_pivot = candidates.groupBy("pivot", "component").count().groupBy("pivot")
    pivot_stats = counts_by_pivot.agg(
        F.expr("max_by(component, (count, component)) AS arena"),
        F.expr("count(*) > 1 AS is_mixed"),
    )
    group_members = Lookup.of(
        pivot_stats.filter("is_mixed").drop("is_mixed"), ["pivot"]
    ).join(candidates)
    return group_members.selectExpr(
        "arena", "node", "component", "component != arena AS is_stray"
    ).distinct()


@dataclass(frozen=True)
class _Arenas:
    """Comparison groups (``arena``) in which each query node (``is_stray``) is compared with all other members.

    Each group is a grid of tiles, with query nodes hash-partitioned across the rows and all nodes across the columns.
    ``is_crowded`` is true if any grid has more than one column.
    """

    members: DataFrame
    grids: Lookup
    is_crowded: bool

    @classmethod
    def of(cls, members: DataFrame, nodes: Lookup, tile_shingles: int) -> "_Arenas":
        members = materialize(nodes.join(members))
        grids = members.groupBy("arena").agg(
            F.expr(f"ceil(sum(if(is_stray, size, 0)) / {tile_shingles}) AS n_rows"),
            F.expr(f"ceil(sum(size) / {tile_shingles}) AS n_columns"),
        )
        grids, (n_groups, n_large_groups) = materialize_with_metrics(
            grids, F.count("*"), F.expr("count_if(n_columns > 1)")
        )
        return cls(members, Lookup(grids, ["arena"], n_groups), n_large_groups > 0)

    def all_tiles(self) -> DataFrame:
        """Replicate each node to every ``tile`` in its grid column, and each query node across its grid row as well."""
        column_tiles = "sequence(x, n_rows * n_columns - 1, n_columns)"
        row_tiles = (
            "if(is_stray, sequence(y * n_columns, (y + 1) * n_columns - 1), array())"
        )
        tiled = self._placed().withColumn(
            "tile", F.expr(f"explode(array_union({column_tiles}, {row_tiles}))")
        )
        return tiled.withColumn(
            "is_stray", F.expr("is_stray AND tile div n_columns = y")
        )

    def one_tile_each(self) -> DataFrame:
        """Return the nodes of multi-column grids, using each node's grid column as its ``tile``."""
        return self._placed().filter("n_columns > 1").withColumnRenamed("x", "tile")

    def _placed(self) -> DataFrame:
        coordinates = (
            "pmod(xxhash64(node), n_rows) AS y",
            "pmod(xxhash64(node, 1), n_columns) AS x",
        )
        return self.grids.join(self.members).selectExpr("*", *coordinates)


def _with_texts(tiles: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    # Force a sort-merge join: near duplicates compress so well that Spark, going by file size, would broadcast gigabytes.
    return tiles.join(texts.select("node", *columns, "text").hint("merge"), "node")


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return edges connecting each query node to every component that has a similar node in the same tile."""
    return _per_tile(
        _with_texts(tiles, texts), ["component"], similarity, _find_spanning_edges
    )


def _count_links(
    tiles: DataFrame, texts: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Compute ``n_links`` per ``digest``: a text's exact duplicates plus all copies of similar texts in its grid row."""
    tile_texts = _with_texts(
        tiles.withColumn("in_column", F.expr("tile % n_columns = x")), texts, "copies"
    )
    counts = _per_tile(
        tile_texts, ["node", "copies", "in_column"], similarity, _count_tile_links
    ).toDF("node", "n_similar")
    totals = texts.join(
        counts.groupBy("node").agg(F.sum("n_similar").alias("n_similar")),
        "node",
        "left",
    )
    return totals.selectExpr("digest", "coalesce(n_similar, 0) + copies - 1 AS n_links")


class _Tile:
    """The nodes compared in one tile, with shingles dictionary-encoded so overlaps can be computed by array lookup."""

    def __init__(self, rows: list[dict], similarity: _Similarity):
        self._rows, self._similarity = rows, similarity
        self._sizes, self._n_shared = np.array(
            [len(row["shingles"]) for row in rows]
        ), self.column("n_shared")
        vocabulary, shingle_ids = np.unique(
            np.concatenate([row["shingles"] for row in rows]), return_inverse=True
        )
        self._sets = Ragged(shingle_ids, lengths_to_bounds(self._sizes))
        self._is_own = np.zeros(len(vocabulary), bool)

    def column(self, name: str) -> np.ndarray:
        return np.array([row[name] for row in self._rows])

    def similar_to(self, one: int, is_candidate: np.ndarray) -> np.ndarray:
        """Return the indices of candidates similar to the node at index ``one``, pruning by shingle counts first."""
        summed_sizes = self._sizes + self._sizes[one]
        can_match = self._similarity.is_reached(
            np.minimum(self._n_shared, self._n_shared[one]), summed_sizes
        )
        candidates = np.flatnonzero(is_candidate & can_match)
        if not len(candidates):
            return candidates
        candidate_sets = self._sets.take(candidates)
        self._is_own[self._sets[one]] = True
        overlaps = np.add.reduceat(
            self._is_own[candidate_sets.values],
            candidate_sets.bounds[:-1],
            dtype=np.int64,
        )
        self._is_own[self._sets[one]] = False
        return candidates[
            self._similarity.is_reached(overlaps, summed_sizes[candidates])
        ]


def _per_tile(
    members: DataFrame,
    columns: Sequence[str],
    similarity: _Similarity,
    work: Callable[[_Tile], Iterator[tuple[int, int]]],
) -> DataFrame:
    """Apply ``work`` to each tile, with the extra ``columns`` available, and return its pairs as ``a`` and ``b``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = []
        for _, rows in groupby(
            _iter_shingled_rows(batches, similarity), itemgetter("arena", "tile")
        ):
            pairs.extend(work(_Tile(list(rows), similarity)))
        yield pa.record_batch(
            list(np.array(pairs, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    tiles = members.repartition("arena", "tile").select(
        "arena", "tile", *columns, "n_shared", "is_stray", "text"
    )
    return tiles.sortWithinPartitions("arena", "tile").mapInArrow(
        process_partition, "a long, b long"
    )


def _iter_shingled_rows(
    batches: Iterator[pa.RecordBatch], similarity: _Similarity
) -> Iterator[dict]:
    for batch in chunk_batches(batches, "text"):
        sets = similarity.sets(batch)
        for index, row in enumerate(batch.drop_columns("text").to_pylist()):
            yield row | {"shingles": sets[index]}


def _find_spanning_edges(tile: _Tile) -> Iterator[tuple[int, int]]:
    """Yield pairs of components to merge, skipping nodes that are already connected."""
    components = tile.column("component")
    is_unvisited = np.ones(len(components), bool)
    for query_index in np.flatnonzero(tile.column("is_stray")):
        is_unvisited[query_index] = False
        matches = tile.similar_to(
            query_index, is_unvisited & (components != components[query_index])
        )
        if len(matches):
            matched_components = np.unique(components[matches])
            yield from (
                (components[query_index], other) for other in matched_components
            )
            components[np.isin(components, matched_components)] = components[
                query_index
            ]


def _count_tile_links(tile: _Tile) -> Iterator[tuple[int, int]]:
    """Yield each query node in the tile with the total ``copies`` of the similar nodes in the tile's grid column."""
    nodes, copies, in_column = map(tile.column, ["node", "copies", "in_column"])
    for query_index in np.flatnonzero(tile.column("is_stray")):
        yield nodes[query_index], copies[
            tile.similar_to(query_index, in_column & (nodes != nodes[query_index]))
        ].sum()
