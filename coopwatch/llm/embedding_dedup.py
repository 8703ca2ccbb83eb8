"""Near-duplicate detection for embeddings, prefiltered with binary codes and verified in double precision.

Distinct vectors are ordered by cell and split into *grid columns* of bounded size. Each vector is indexed in one grid
column and, as a query, probes that column and every later one that cannot be pruned by cell centroid and radius. The
prefilter shuffles only the query's code; the full vector is sent only to tiles where the code's confidence bound
allows a match. Tiles return link counts and spanning edges instead of all matching pairs.

If the vectors are spread uniformly over many dimensions, no cell can be pruned and the prefilter checks every pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopwatch.llm.arrays import Ragged, row_slices
from coopwatch.llm.binary_codes import BinaryCodes, Quantizer
from coopwatch.llm.components import connected_components
from coopwatch.llm.frames import (
    ROW_STRUCT,
    num_partitions_for,
    store,
    uniform,
    unwrap_columns,
    wrap_columns,
)
from coopwatch.llm.vector_cells import Cells
from coopwatch.operators.joins import Lookup
from coopwatch.runtime import materialize, materialize_with_metrics, rows_per_task

_VECTOR_KEY = ["key_high", "key_low"]
_CELL_KEY = ["length", "cell"]
_BALL_KEY = [*_CELL_KEY, "home"]
_GRID_COLUMN_KEY = ["length", "x"]
_TILE_KEY = [*_GRID_COLUMN_KEY, "y"]
_CORRECTION_COLUMNS = ["scale", "shift", "spread"]
_INDEXED_DDL = (
    "node long, copies long, length int, vector array<double>, cell long, "
    "code binary, scale float, shift float, spread float"
)
_QUERIES_PER_INDEXED_VECTOR = 4
_PROBES_PER_VECTOR_PER_PASS = 16
_VALUES_PER_BATCH = 1 << 16
_DISTANCE_TOLERANCE = 1e-6


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    deviations: float = 4.0,
    sample_values: int = 4_000_000,
    tile_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``), linking rows whose cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that is the row's own id). No pair below the threshold is linked. Cells are fitted
    on a sample of about ``sample_values`` scalar values, but their radii are computed over all vectors, so cell pruning
    never drops a match. A pair is verified unless its estimate is more than ``deviations`` standard deviations below
    the threshold.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, and neither are
    vectors of different dimensions. Duplicate rows are linked to each other. A row without an id gets its cluster's id,
    which is null if no member has one.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    vector = F.col("embedding").cast("array<double>")
    keyed = wrap_columns(
        vectors,
        vector=vector,
        key_high=F.xxhash64(vector),
        key_low=F.xxhash64(F.size(vector), vector),
    )
    by_vector = keyed.filter(_is_finite_nonzero(F.col("vector"))).groupBy(*_VECTOR_KEY)
    deduplicated = by_vector.agg(
        F.count("*").alias("copies"),
        F.min(f"{ROW_STRUCT}.vec_id").alias("first_id"),
        F.first("vector").alias("vector"),
    )
    with_node_ids = deduplicated.withColumns(
        {"node": F.monotonically_increasing_id(), "length": F.size("vector")}
    )
    nodes = store(with_node_ids, "vectors")

    search = _SimilaritySearch(
        _fit_index(nodes, sample_values, tile_rows / 4, seed),
        threshold,
        deviations,
        seed,
    )
    indexed = store(
        nodes.select("node", "copies", "length", "vector").mapInArrow(
            search.index, _INDEXED_DDL
        ),
        "codes",
    )
    edges = _find_edges_by_tile(
        _assign_grid_columns(indexed, tile_rows), search, tile_rows
    )

    components = connected_components(edges.selectExpr("node AS a", "root AS b"))
    with_link_counts = nodes.join(
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    labelled = components.join(with_link_counts, "left").selectExpr(
        *_VECTOR_KEY,
        "first_id",
        "coalesce(component, node) AS component",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    labelled = materialize(labelled.filter("n_links > 0"))
    component_ids = Lookup.of(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
    clustered = Lookup.of(component_ids.join(labelled), _VECTOR_KEY).join(
        keyed.drop("vector"), "left"
    )
    component_id = F.coalesce("component_id", f"{ROW_STRUCT}.vec_id")
    is_representative = component_id.eqNullSafe(F.col(f"{ROW_STRUCT}.vec_id"))
    return unwrap_columns(
        clustered,
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=is_representative,
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return Ragged.of_lists(vectors).values.reshape(len(vectors), -1)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale same-dimension vectors by a power of two each, so squares cannot overflow and no rounding error is added."""
    matrix = _to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch["length"].to_numpy()
    for dim in np.unique(dims).tolist():
        yield dim, batch.filter(dims == dim)


def _fit_index(
    nodes: DataFrame, sample_values: int, rows_per_cell: float, seed: int
) -> dict[int, tuple[Quantizer, Cells]]:
    """Fit a quantizer and cells for each vector dimension found in a sample of ``nodes``."""
    fraction = min(sample_values / (nodes.agg(F.sum("length")).first()[0] or 1), 1.0)
    sample_key = uniform(F.lit(seed), *_VECTOR_KEY)
    sample = nodes.filter(sample_key < fraction).select(
        "length", "vector", sample_key.alias("lot")
    )
    models_by_dim = {}
    for batch in sample.toArrow().sort_by("lot").combine_chunks().to_batches():
        for dim, rows in _group_by_dimension(batch):
            unit_vectors = _l2_normalize(rows["vector"])
            cells = Cells.fit(
                unit_vectors, len(unit_vectors) / fraction / rows_per_cell, seed
            )
            models_by_dim[dim] = Quantizer(unit_vectors.mean(axis=0), seed), cells
    return models_by_dim


@dataclass(frozen=True)
class _SimilaritySearch:
    """Indexing, prefiltering and verification steps that run on the executors."""

    fitted: dict[int, tuple[Quantizer, Cells]]
    threshold: float
    deviations: float
    seed: int

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(
                Ragged.of_lists(batch["vector"]).bounds, _VALUES_PER_BATCH
            ):
                yield from (
                    self._indexed(dim, rows)
                    for dim, rows in _group_by_dimension(batch[row_slice])
                )

    def screen(self, queries: pa.Table, indexed: pa.Table) -> pa.Table:
        """Prefilter a tile by binary code, returning the query and indexed nodes that appear in a candidate pair."""
        sides = [
            side.select([*_TILE_KEY, "node", "is_visitor"])
            for side in (queries, indexed)
        ]
        if not len(queries) or not len(indexed):
            return sides[0][:0]
        candidates = self._candidates(
            _to_single_batch(queries), _to_single_batch(indexed)
        )
        filtered_sides = [
            sides[0].filter(candidates.any(axis=1)),
            sides[1].filter(candidates.any(axis=0)),
        ]
        return pa.concat_tables(filtered_sides, promote_options="default")

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each linked node with its count of matching rows and its component ``root`` within the tile."""
        names = ["node", "n_links", "root"]
        is_query = tile["is_visitor"].to_numpy()
        queries = _to_single_batch(tile.filter(is_query))
        indexed = _to_single_batch(tile.filter(~is_query))
        query_vectors = _rescale_vectors(queries["vector"])
        indexed_vectors = _rescale_vectors(indexed["vector"])
        cosines = query_vectors @ indexed_vectors.T
        cosines /= np.outer(
            np.linalg.norm(query_vectors, axis=1),
            np.linalg.norm(indexed_vectors, axis=1),
        )
        adjacency = _is_canonical_pair(queries, indexed) & (cosines >= self.threshold)
        nodes = np.concatenate([queries["node"], indexed["node"]])
        n_links = np.concatenate(
            [
                adjacency @ indexed["copies"].to_numpy(),
                queries["copies"].to_numpy() @ adjacency,
            ]
        )
        return pa.table(
            [nodes, n_links, nodes[_find_component_roots(adjacency)]], names=names
        ).filter(n_links > 0)

    def _for_length(self, dim: int) -> tuple[Quantizer, Cells]:
        return self.fitted.get(dim) or (
            Quantizer(np.zeros(dim), self.seed),
            Cells((), self.seed),
        )

    def _indexed(self, dim: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        def to_ragged(matrix: np.ndarray) -> Ragged:
            return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

        quantizer, cells = self._for_length(dim)
        unit_vectors = _l2_normalize(batch["vector"])
        codes = quantizer.encode(unit_vectors)
        index_columns = [cells.nearest(unit_vectors), to_ragged(codes.bits).to_binary()]
        index_columns += [getattr(codes, factor) for factor in _CORRECTION_COLUMNS]
        return pa.record_batch(
            [*batch.columns, *index_columns],
            names=[*batch.column_names, "cell", "code", *_CORRECTION_COLUMNS],
        )

    def _candidates(
        self, queries: pa.RecordBatch, indexed: pa.RecordBatch
    ) -> np.ndarray:
        """Return a boolean mask of the pairs that need exact verification."""
        quantizer, _ = self._for_length(queries["length"][0].as_py())
        bits = Ragged.of_bytes(queries["code"]).values.reshape(len(queries), -1)
        codes = BinaryCodes(
            bits, *(queries[factor].to_numpy() for factor in _CORRECTION_COLUMNS)
        )
        estimates, stddev = quantizer.estimate(codes, _l2_normalize(indexed["vector"]))
        tolerance = np.sqrt(np.finfo(np.float32).eps)
        is_candidate = (
            estimates + self.deviations * stddev >= self.threshold - tolerance
        )
        return is_candidate & _is_canonical_pair(queries, indexed)


def _is_canonical_pair(queries: pa.RecordBatch, indexed: pa.RecordBatch) -> np.ndarray:
    """Mask out duplicate pairs: nodes in one grid column probe each other, so keep only the smaller id as the query."""
    is_cross_column = queries["home"].to_numpy() != queries["x"].to_numpy()
    return is_cross_column[:, None] | (
        queries["node"].to_numpy()[:, None] < indexed["node"].to_numpy()
    )


def _to_single_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label the rows, then the columns, of a bipartite adjacency matrix with the first row in their component."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return np.concatenate([row_roots, column_roots])


def _assign_grid_columns(indexed: DataFrame, tile_rows: int) -> DataFrame:
    """Add each vector's grid column (``home``) and the ``last`` grid column for its dimension.

    Small cells share a grid column and large cells span several. The running sum is computed over one small row per
    cell, never over the vectors.
    """
    dim_window = Window.partitionBy("length")
    start_offset = F.sum("count").over(dim_window.orderBy("cell")) - F.col("count")
    last_column = F.floor((F.sum("count").over(dim_window) - 1) / tile_rows)
    cell_offsets = Lookup.of(
        indexed.groupBy(*_CELL_KEY)
        .count()
        .withColumns({"start": start_offset, "last": last_column}),
        _CELL_KEY,
    )
    grid_column = F.expr(f"(start + pmod(xxhash64(node), count)) div {tile_rows}")
    return (
        cell_offsets.join(indexed)
        .withColumn("home", grid_column)
        .drop("start", "count")
    )


def _compute_bounding_ball(members: pa.Table) -> pa.Table:
    """Compute the centroid and enclosing radius of one cell's unit vectors within one grid column."""
    unit_vectors = _l2_normalize(_to_single_batch(members)["vector"])
    centroid = unit_vectors.mean(axis=0)
    ball = {
        "count": [len(unit_vectors)],
        "centre": [centroid],
        "radius": [np.linalg.norm(unit_vectors - centroid, axis=1).max()],
    }
    return pa.table({name: members[name][:1] for name in [*_BALL_KEY, "last"]} | ball)


def _build_probe_routes(vectors: DataFrame, threshold: float) -> DataFrame:
    """List the grid columns ``x`` that each ball's ``count`` vectors must probe after triangle-inequality pruning."""
    by_ball = vectors.select(*_BALL_KEY, "last", "vector").groupBy(*_BALL_KEY)
    ddl = "length int, cell long, home long, last long, count long, centre array<double>, radius double"
    balls = store(
        by_ball.applyInArrow(lambda rows: _compute_bounding_ball(rows), ddl), "balls"
    )
    max_distance = math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE

    def is_within_range(other: Column) -> Column:
        diffs = F.zip_with("centre", other["centre"], lambda left, right: left - right)
        distance = F.sqrt(
            F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
        )
        return distance <= F.col("radius") + other["radius"] + max_distance

    target_balls = F.collect_list(F.struct("centre", "radius")).alias("hosts")
    grid_columns = (
        balls.withColumnRenamed("home", "x")
        .groupBy(*_GRID_COLUMN_KEY)
        .agg(target_balls)
    )
    candidate_routes = balls.withColumn(
        "x", F.expr("explode(sequence(home, last))")
    ).join(grid_columns, _GRID_COLUMN_KEY)
    return candidate_routes.filter(F.exists("hosts", is_within_range)).select(
        *_BALL_KEY, "x", "count"
    )


def _find_edges_by_tile(
    vectors: DataFrame, search: _SimilaritySearch, tile_rows: int
) -> DataFrame:
    """Find spanning edges and link counts, hash-partitioning each grid column's queries into tiles.

    Grid columns are processed in multiple passes, so peak shuffle storage grows only with the size of the table.
    """
    routes, (n_probes, n_vectors) = materialize_with_metrics(
        _build_probe_routes(vectors, search.threshold),
        F.sum("count"),
        F.expr("sum(if(x = home, count, 0))"),
    )
    probes_per_pass = max(
        (n_vectors or 0) * _PROBES_PER_VECTOR_PER_PASS,
        rows_per_task(vectors.sparkSession),
    )
    n_passes = num_partitions_for(n_probes or 0, probes_per_pass)
    n_tiles = F.expr(
        f"ceil(sum(count) / {tile_rows * _QUERIES_PER_INDEXED_VECTOR}) AS n_tiles"
    )
    tile_counts = Lookup.of(
        routes.groupBy(*_GRID_COLUMN_KEY).agg(n_tiles), _GRID_COLUMN_KEY
    )

    def run_pass(pass_index: int) -> DataFrame:
        is_in_pass = F.col("x") % n_passes == pass_index
        queries = tile_counts.join(
            vectors.join(routes.filter(is_in_pass), _BALL_KEY)
        ).selectExpr(
            *_GRID_COLUMN_KEY,
            "pmod(xxhash64(node, 1), n_tiles) AS y",
            "node",
            "true AS is_visitor",
            "home",
            "code",
            *_CORRECTION_COLUMNS,
        )
        indexed = tile_counts.join(
            vectors.withColumnRenamed("home", "x").filter(is_in_pass)
        ).selectExpr(
            *_GRID_COLUMN_KEY,
            "explode(sequence(0L, n_tiles - 1)) AS y",
            "node",
            "false AS is_visitor",
            "vector",
        )
        tiles = queries.groupBy(*_TILE_KEY).cogroup(
            indexed.toDF(*indexed.columns).groupBy(*_TILE_KEY)
        )
        candidates = tiles.applyInArrow(
            lambda queries, indexed: search.screen(queries, indexed),
            "length int, x long, y long, node long, is_visitor boolean",
        )
        candidate_tiles = candidates.join(
            vectors.select("node", "home", "copies", "vector"), "node"
        ).groupBy(*_TILE_KEY)
        return store(
            candidate_tiles.applyInArrow(
                lambda tile: search.link(tile), "node long, n_links long, root long"
            ),
            "links",
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))
