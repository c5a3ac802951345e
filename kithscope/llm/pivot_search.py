"""Exact top-k inner product search that prunes candidates using a pivot table (LAESA, Micó et al. 1994).

Every vector's distance to each pivot is computed once. By the triangle inequality, the distance between a
query and a candidate is at least the largest difference between their distances to any pivot. Since
q·x = (|q|² + |x|² - distance²) / 2, this gives an upper bound on the score. Candidates are scored in descending
bound order, and the search stops once all remaining bounds are below the k-th best score.

Vectors are sorted by nearest pivot and partitioned into blocks. Each query first searches its home block, the
one it sorts into. The k-th score there becomes its score threshold (`floor`) for all other blocks. A candidate
block is not shuffled to a query block if its pivot distance ranges show it cannot reach any query's threshold.

Pruning effectiveness depends on the data: clustered vectors are mostly skipped, while vectors distributed
uniformly over many dimensions are all scored. The result is exact either way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    shiftleft,
    size,
    when,
    zip_with,
)

from kithscope.llm.corpus import prepare_workers
from kithscope.llm.selection import bounded_sample
from kithscope.plans.ranking import get_top_k_per_group, with_running_totals
from kithscope.plans.sizing import get_shuffle_partitions
from kithscope.plans.workspace import materialize, materialize_with_metrics, release

# Up to this squared norm, every score and its partial sums fit in a long.
MAX_SQUARED_LENGTH = 9.2e18

_SAMPLE_PER_PIVOT = 32
_FIRST_SLICE = 128
_LARGEST_SLICE = 1024
_DISTANCE_STEPS = 2**15 - 1
_TASKS_PER_PARTITION = 16
# Relative tolerance, well above the rounding error of a distance stored as a float.
_ROUNDING = 1e-5


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    pivots: int = 32,
    block_rows: int = 4096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` scores, breaking ties by lowest vec_id.

    Both inputs have a `vec_id` and an integer array `vector`. A candidate with the query's own id is skipped.
    Rows with a null id, a null vector or a null component are dropped, as are vectors exceeding
    `MAX_SQUARED_LENGTH`. Vectors with fewer dimensions, including empty ones, are zero-padded. Duplicate
    candidates are ranked separately; queries are deduplicated on id and vector.

    Neither input has to be small: both are partitioned into blocks of about `block_rows` rows, and a task searches
    one candidate block for one query block. Pivots are chosen from a sample of 32 rows per pivot.
    """
    prepare_workers(candidates.sparkSession)
    pivot_vectors = choose_pivots(candidates, pivots)
    is_query = col("is_query")
    combined_df = (
        _filter_valid_vectors(queries).distinct().withColumn("is_query", lit(True))
    )
    combined_df = combined_df.union(
        _filter_valid_vectors(candidates).withColumn("is_query", lit(False))
    )
    distances_df, metrics = materialize_with_metrics(
        with_pivot_distances(combined_df, pivot_vectors), queries=count_if(is_query)
    )
    # Use smaller blocks when there are few queries, to spread the work across all cores.
    queries_per_core = math.ceil(
        metrics["queries"] / candidates.sparkSession.sparkContext.defaultParallelism
    )
    blocks_df = materialize(
        _assign_blocks(
            distances_df,
            block_rows,
            min(block_rows, max(queries_per_core, _LARGEST_SLICE)),
        )
    )
    query_df = blocks_df.filter(is_query)
    candidate_df = blocks_df.filter(~is_query).select(
        "block", "vec_id", "vector", "distances"
    )

    unbounded_query_df = query_df.withColumn("floor", lit(None).cast("long"))
    home_matches_df = materialize(
        _search(
            unbounded_query_df,
            candidate_df,
            query_df.select("query_block", "block").distinct(),
            k,
        )
    )
    thresholds_df = home_matches_df.groupBy("query_no").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    bounded_query_df = materialize(
        query_df.withColumnRenamed("block", "home").join(
            thresholds_df, "query_no", "left"
        )
    )
    tiles_df = materialize(
        reachable_tiles(bounded_query_df, candidate_df, len(pivot_vectors))
    )
    other_matches_df = _search(
        bounded_query_df.join(tiles_df, "query_block").filter("block <> home"),
        candidate_df,
        tiles_df,
        k,
    )

    top_k_df = get_top_k_per_group(
        home_matches_df.union(other_matches_df), "query_no", k, desc("score"), "vec_id"
    )
    result_df = materialize(
        top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")
    )
    release(distances_df, blocks_df, home_matches_df, bounded_query_df, tiles_df)
    return result_df


def _assign_blocks(
    distances_df: DataFrame, block_rows: int, query_block_rows: int
) -> DataFrame:
    """Number the queries and assign each row to the `block` of its neighbouring candidates in pivot order."""
    pivot_distances = F.slice("distances", 2, size("distances"))
    radius = array_min(pivot_distances)
    is_query = col("is_query").cast("int")
    sort_keys = [
        array_position(pivot_distances, radius),
        radius,
        col("vec_id"),
        is_query,
    ]
    return with_running_totals(
        distances_df, sort_keys, query_no=is_query, candidate_no=1 - is_query
    ).selectExpr(
        "*",
        f"greatest(candidate_no - 1, 0) DIV {block_rows} AS block",
        f"(query_no - 1) DIV {query_block_rows} AS query_block",
    )


def reachable_tiles(
    queries: DataFrame, candidates: DataFrame, pivots: int
) -> DataFrame:
    """Return the (query_block, block) pairs in which a candidate could still reach a query's `floor` score."""

    def build_bounding_box(prefix: str) -> list[Column]:
        aggregates = {"low": F.min, "high": F.max}.items()
        return [
            array(*(agg(col("distances")[i]) for i in range(pivots))).alias(
                f"{prefix}_{suffix}"
            )
            for suffix, agg in aggregates
        ]

    def compute_gaps(low_col: str, high_col: str) -> Column:
        return zip_with(
            low_col, high_col, lambda low, high: low * (1 - _ROUNDING) - high
        )

    # The first pivot is the origin, so the first distance is the vector's norm.
    squared_norm = F.pow(col("distances")[0], 2) * (1 + _ROUNDING)
    slack = coalesce(squared_norm - 2.0 * col("floor"), lit(math.inf))
    candidate_bounds_df = candidates.groupBy("block").agg(
        F.max(squared_norm).alias("longest"), *build_bounding_box("block")
    )
    query_bounds_df = queries.groupBy("query_block").agg(
        F.max(slack).alias("slack"), *build_bounding_box("query")
    )
    block_ids = sequence(
        lit(0), lit(candidates.agg(F.max("block")).first()[0] or 0).cast("long")
    )
    min_distance = array_max(
        concat(
            compute_gaps("query_low", "block_high"),
            compute_gaps("block_low", "query_high"),
            lit([0.0]),
        )
    )
    tiles_df = query_bounds_df.withColumn("block", explode(block_ids)).join(
        candidate_bounds_df, "block"
    )
    return tiles_df.filter(
        F.pow(min_distance, 2) <= col("slack") + col("longest")
    ).select("query_block", "block")


def _search(
    queries: DataFrame, candidates: DataFrame, tiles_df: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` candidates for each query row within that row's `block`."""
    num_tasks = max(
        1,
        min(
            tiles_df.count(),
            _TASKS_PER_PARTITION * get_shuffle_partitions(tiles_df.sparkSession),
        ),
    )

    def group_by_tile(df: DataFrame, *columns: str):
        tile_id = shiftleft("query_block", 32) + col("block")
        keyed_df = df.select(
            tile_id.alias("tile"), *(col(name).alias(name) for name in columns)
        )
        return keyed_df.repartition(num_tasks, "tile").groupBy("tile")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k)

    return (
        group_by_tile(queries, "query_no", "floor", "vec_id", "vector", "distances")
        .cogroup(
            group_by_tile(
                candidates.join(tiles_df, "block"), "vec_id", "vector", "distances"
            )
        )
        .applyInArrow(
            search_tile, "query_no long, query_id long, vec_id long, score long"
        )
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_LENGTH)
    )


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        vectors - np.pad(point, (0, vectors.shape[1] - len(point))), axis=1
    )


def choose_pivots(vectors_df: DataFrame, max_pivots: int) -> np.ndarray:
    """Select pivots from a sample by farthest-first traversal, starting with the origin."""
    sample = _filter_valid_vectors(
        bounded_sample(vectors_df, "vec_id", max_pivots * _SAMPLE_PER_PIVOT)
    ).toArrow()
    points = _to_padded_matrix(sample["vector"]).astype(np.float64)
    pivots = [np.zeros(points.shape[1])]
    min_distances = _distances(points, pivots[0])
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(min_distances, _distances(points, pivots[-1]))
    return np.array(pivots)


def with_pivot_distances(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add a `distances` column with the distance from each row's `vector` to every pivot."""

    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(
                np.float64
            )
            distances = np.column_stack(
                [_distances(points, pivot) for pivot in pivots]
            ).astype(np.float32)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(pivots)
            yield batch.append_column(
                "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
            )

    return vectors_df.mapInArrow(
        append_distances,
        f"{vectors_df.schema.toNullable().toDDL()}, distances array<float>",
    )


@dataclass(frozen=True)
class Matches:
    ids: np.ndarray
    scores: np.ndarray
    scored: int


class PivotBlock:
    """A block of candidates with their pivot distances. `longest_query` is the largest squared query norm."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        distances: np.ndarray,
        longest_query: float,
    ):
        self._ids = ids
        self._squared = np.square(vectors, dtype=np.float64).sum(axis=1)
        # No partial sum exceeds this bound, and floats represent integers exactly up to their mantissa width.
        max_score = math.sqrt(self._squared.max(initial=1) * max(longest_query, 1))
        self._vectors = vectors.astype(
            np.float32
            if max_score < 2**23
            else np.float64 if max_score < 2**52 else np.int64
        )
        self._step = float(distances.max(initial=1)) / _DISTANCE_STEPS
        self._by_pivot = np.ascontiguousarray(self._in_steps(distances).T)
        self._gaps = np.empty_like(self._by_pivot)

    def _in_steps(self, distances: np.ndarray) -> np.ndarray:
        """Quantise distances to int16 for vectorised comparison. Clipping is safe, as it only narrows the gaps."""
        return np.minimum(distances / self._step, _DISTANCE_STEPS).astype(np.int16)

    def upper_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score. Gaps are reduced by two steps to allow for rounding."""
        np.abs(
            np.subtract(
                self._by_pivot, self._in_steps(distances)[:, None], out=self._gaps
            ),
            out=self._gaps,
        )
        min_distances = np.maximum(self._gaps.max(axis=0) - 2, 0) * self._step
        squared_norm_sums = self._squared + np.square(query, dtype=np.float64).sum()
        return (
            squared_norm_sums * (1 + 2.0**-40) - min_distances * min_distances
        ) * 0.5

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score=-math.inf,
    ) -> Matches:
        """Return the top `k` matches, scoring growing batches in bound order until none can reach the k-th score."""
        bounds = self.upper_bounds(query, distances)
        order = np.flatnonzero((bounds >= min_score) & (self._ids != query_id))
        # 16-bit keys give an approximate order in linear time. Early termination uses the unquantised bounds.
        max_bound = bounds.max()
        sort_keys = (
            (max_bound - bounds.take(order)) * (65535 / (max_bound - bounds.min() + 1))
        ).astype(np.uint16)
        order = order.take(np.argsort(sort_keys, kind="stable"))
        bounds = bounds.take(order)
        query = query.astype(self._vectors.dtype)
        scores = np.empty(len(order), np.int64)
        num_scored = 0
        batch_size = max(k, _FIRST_SLICE)
        threshold = min_score
        while num_scored < len(order) and bounds[num_scored:].max() >= threshold:
            rows = order[num_scored : num_scored + batch_size]
            scores[num_scored : num_scored + batch_size] = (
                self._vectors.take(rows, axis=0) @ query
            )
            num_scored = num_scored + len(rows)
            batch_size = min(4 * batch_size, _LARGEST_SLICE)
            if (
                len(qualifying := scores[:num_scored][scores[:num_scored] >= threshold])
                >= k
            ):
                threshold = np.sort(qualifying)[-k]
        qualifying = np.flatnonzero(scores[:num_scored] >= threshold)
        ids = self._ids[order[qualifying]]
        scores = scores[qualifying]
        top_k = np.lexsort((ids, -scores))[:k]
        return Matches(ids[top_k], scores[top_k], num_scored)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_indices, ids, scores = ([np.empty(0, np.int64)] for _ in range(3))
    if len(queries) and len(candidates):
        candidate_vectors = _to_padded_matrix(
            candidates["vector"],
            pc.max(pc.list_value_length(queries["vector"])).as_py(),
        )
        query_vectors = _to_padded_matrix(queries["vector"], candidate_vectors.shape[1])
        distances = _to_padded_matrix(queries["distances"])
        max_squared_norm = np.square(query_vectors, dtype=np.float64).sum(axis=1).max()
        block = PivotBlock(
            candidates["vec_id"].to_numpy(),
            candidate_vectors,
            _to_padded_matrix(candidates["distances"]),
            max_squared_norm,
        )
        for row, (query_id, min_score) in enumerate(
            zip(queries["vec_id"].to_pylist(), queries["floor"].to_pylist())
        ):
            matches = block.search(
                query_id,
                query_vectors[row],
                distances[row],
                k,
                -math.inf if min_score is None else min_score,
            )
            query_indices.append(np.full(len(matches.ids), row))
            ids.append(matches.ids)
            scores.append(matches.scores)
    query_keys = queries.select(["query_no", "vec_id"]).take(
        np.concatenate(query_indices)
    )
    columns = [*query_keys.columns, np.concatenate(ids), np.concatenate(scores)]
    return pa.table(columns, ["query_no", "query_id", "vec_id", "score"])
