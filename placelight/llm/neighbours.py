"""Approximate nearest neighbours by cosine, using shifted Hilbert curves (Liao et al., 2001).

Each curve projects the vectors onto a few random axes, shifts them, and sorts them by Hilbert
key. Spark range-partitions each ordering and splits it into equal-sized blocks. A query is
compared with the blocks around its own on every curve, and the candidates are merged and reranked.

The number of blocks to search depends on the data, so it is calibrated: a few probe queries are
answered by brute force, and the window is sized to reach the target recall on them. Clustered
vectors need only a narrow window. For unstructured vectors, no ordering can prune much.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelight.functions.vectors import (
    flatten_lists,
    is_finite_vector,
    to_matrix,
    normalize_rows,
)
from placelight.llm.batches import positions_in_runs
from placelight.operators.joins import lookup
from placelight.operators.ranking import with_global_row_number
from placelight.sources.scratch import materialize

_CANDIDATES_SCHEMA = "asker binary, point binary, id long, score double"
_AXES, _BITS = 10, 6
# Maximum adjacent blocks per segment. A segment receives queries from up to twice as many blocks.
_BLOCKS_PER_SEGMENT = 32
_SCORES_PER_PRODUCT = 1 << 21


class NeighbourSearchResult(NamedTuple):
    """The result of a nearest neighbour search.

    Attributes:
        matches: ``query_id``, 1-based ``rank``, the key and ``score`` (exact cosine similarity).
        reach: The search radius, in blocks on either side of the query's own block.
        recall: The fraction of the probe queries' true neighbours within that radius.
    """

    matches: DataFrame
    reach: int
    recall: float


@dataclass(frozen=True)
class HilbertKnnSearch:
    """Finds the ``k`` nearest neighbours of each query row in a table, excluding the row itself.

    Ties are broken by the smaller key. A row is skipped if its key is null, or if its vector is
    null, is zero, contains a null or non-finite value, or does not have the most common dimension.
    Duplicate rows count once. Identical vectors are indexed and searched as a single point.

    Attributes:
        n_curves: More curves allow narrower windows, but each shuffles the vectors once.
        target_recall: The fraction of the probes' true neighbours that the windows must contain.
        max_probes: The number of queries, sampled by hash, answered by brute force to measure
            recall. Also the number of points sampled to centre and scale the axes.
    """

    k: int = 5
    n_curves: int = 8
    block_rows: int = 512
    target_recall: float = 0.97
    max_probes: int = 256
    seed: int = 0
    key: str = "vec_id"
    vector: str = "embedding"

    def search(self, df: DataFrame, is_query: Column) -> NeighbourSearchResult:
        """Index all rows and find the neighbours of those where ``is_query`` is true."""
        rows, dim = self._usable_rows(df, is_query)
        points = materialize(self._points(rows), "points")
        blocks = self._places(points, dim)
        radius, recall = self._measure_reach(points, blocks, dim)
        candidates = self._best(
            self._search_windows(points, blocks, dim, radius), "asker", self.k + 1
        )
        queries = (
            rows.filter("is_query")
            .selectExpr("id AS query_id", "point AS asker")
            .distinct()
        )
        neighbours = lookup(
            queries,
            materialize(candidates, "finds"),
            ["asker"],
            spread_by=["query_id"],
            how="inner",
        )
        matches = self._best(neighbours.filter("id != query_id"), "query_id", self.k)
        matches = matches.select(
            "query_id", "rank", F.col("id").alias(self.key), "score"
        )
        return NeighbourSearchResult(matches, radius, recall)

    def _usable_rows(self, df: DataFrame, is_query: Column) -> tuple[DataFrame, int]:
        vector = F.col("vector")
        rows = df.select(
            F.col(self.key).cast("long").alias("id"),
            F.col(self.vector).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        ).filter(F.col("id").isNotNull() & F.exists(vector, lambda value: value != 0))
        dim_counts = rows.groupBy(F.size(vector).alias("width")).count()
        dim, _ = dim_counts.orderBy(F.desc("count"), "width").first() or (1, 0)
        vector_hash = F.unhex(F.md5(vector.cast("string")))
        return (
            rows.filter(is_finite_vector(vector, dim)).withColumn("point", vector_hash),
            dim,
        )

    def _points(self, rows: DataFrame) -> DataFrame:
        """Deduplicate vectors. Only a vector's k + 1 smallest keys can appear in any result."""
        smallest_ids = (
            rows.select("point", "id")
            .distinct()
            .withColumn(
                "place", F.row_number().over(Window.partitionBy("point").orderBy("id"))
            )
            .filter(F.col("place") <= self.k + 1)
            .groupBy("point")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        )
        vectors = rows.groupBy("point").agg(
            F.first("vector").alias("vector"), F.max("is_query").alias("is_query")
        )
        return vectors.join(smallest_ids, "point")

    def _places(self, points: DataFrame, dim: int) -> DataFrame:
        """Assign each point a ``block`` on every ``curve``. Only keys are sorted, not vectors."""
        sample = normalize_rows(to_matrix(self._draw(points)["vector"], dim))
        rng = np.random.default_rng(self.seed)
        curves = [_Curve.fit(sample, rng) for _ in range(self.n_curves)]

        def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unit_vectors = normalize_rows(to_matrix(batch["vector"], dim))
                for curve_id, curve in enumerate(curves):
                    columns = [
                        np.full(len(batch), curve_id),
                        curve.keys(unit_vectors),
                        batch["point"],
                    ]
                    yield pa.record_batch(columns, ["curve", "key", "point"])

        schema = "curve long, key long, point binary"
        keys = materialize(
            points.select("point", "vector").mapInArrow(compute_keys, schema), "keys"
        )
        block = F.expr(f"position % {max(points.count(), 1)} DIV {self.block_rows}")
        ordered = with_global_row_number(keys, keys.columns, "position")
        return ordered.select("point", "curve", block.alias("block"))

    def _measure_reach(
        self, points: DataFrame, blocks: DataFrame, dim: int
    ) -> tuple[int, float]:
        """Return the smallest radius (at least 1) that meets the target recall, and its recall."""
        probes = points.sparkSession.sparkContext.broadcast(
            self._draw(points.filter("is_query"))
        )
        top_k = self.k + 1

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                windows = [((0, len(probes.value)), (0, len(batch)))]
                candidates = _top_k_in_windows(
                    probes.value, pa.table(batch), windows, dim, top_k
                )
                yield from candidates.to_batches()

        def join_blocks(join_key: str, pairs: DataFrame) -> DataFrame:
            renamed = blocks.withColumnsRenamed(
                {"point": join_key, "block": f"{join_key}_block"}
            )
            return renamed.join(F.broadcast(pairs), join_key)

        ground_truth = self._best(
            points.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA), "asker", top_k
        )
        pairs = materialize(
            ground_truth.filter("asker != point").select("asker", "point", "id"),
            "truth",
        )
        gaps = (
            join_blocks("asker", pairs)
            .join(join_blocks("point", pairs), [*pairs.columns, "curve"])
            .groupBy(*pairs.columns)
            .agg(F.min(F.abs(F.col("asker_block") - F.col("point_block"))).alias("gap"))
        )
        gaps = sorted(row.gap for row in gaps.collect()) or [0]
        radius = max(1, gaps[math.ceil(self.target_recall * len(gaps)) - 1])
        return radius, sum(gap <= radius for gap in gaps) / len(gaps)

    def _search_windows(
        self, points: DataFrame, blocks: DataFrame, dim: int, radius: int
    ) -> DataFrame:
        """Return each query's top candidates within its window on every curve.

        Blocks are grouped into segments (``stretch``) about one window long, so each query is
        shuffled to only two segments per curve. For longer windows, segments are replicated and
        their queries are split across the replicas (``tile``).
        """
        top_k = self.k + 1
        segment_size = min(2 * radius, _BLOCKS_PER_SEGMENT)

        def segment_at(offset: int) -> Column:
            return F.floor((F.col("block") + offset) / segment_size)

        tiles = F.explode(
            F.sequence(F.lit(0), F.lit(math.ceil(2 * radius / segment_size) // 2))
        )
        index_rows = points.drop("is_query").join(blocks, "point")
        index_rows = index_rows.select(
            "*", segment_at(0).alias("stretch"), tiles.alias("tile")
        )
        query_segments = F.posexplode(
            F.sequence(segment_at(-radius), segment_at(radius))
        )
        query_rows = (
            points.filter("is_query")
            .join(blocks, "point")
            .select(
                "point",
                "vector",
                "curve",
                "block",
                query_segments.alias("tile", "stretch"),
            )
            .withColumn("tile", F.floor(F.col("tile") / 2))
            .filter("stretch >= 0")
        )
        return (
            index_rows.unionByName(query_rows, allowMissingColumns=True)
            .groupBy("curve", "stretch", "tile")
            .applyInArrow(
                lambda rows: _search_segment(rows, radius, dim, top_k),
                _CANDIDATES_SCHEMA,
            )
        )

    def _draw(self, points: DataFrame) -> pa.Table:
        return (
            points.select("point", "vector")
            .orderBy("point")
            .limit(self.max_probes)
            .toArrow()
        )

    @staticmethod
    def _best(candidates: DataFrame, query_col: str, top_k: int) -> DataFrame:
        """Deduplicate and keep the ``top_k`` per query. Spark also limits before the shuffle."""
        rank = F.row_number().over(
            Window.partitionBy(query_col).orderBy(F.desc("score"), "id")
        )
        deduplicated = candidates.groupBy(query_col, "point", "id").agg(
            F.max("score").alias("score")
        )
        return deduplicated.withColumn("rank", rank).filter(F.col("rank") <= top_k)


class _Curve(NamedTuple):
    """Maps unit vectors into the unit cube by random projection, CDF transform and shift."""

    axes: np.ndarray
    centre: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "_Curve":
        dim = sample.shape[1]
        axes, _ = np.linalg.qr(rng.standard_normal((dim, min(dim, _AXES))))
        projected = (sample if len(sample) else np.zeros((1, dim))) @ axes
        scale = np.maximum(projected.std(axis=0), 1e-9)
        return cls(axes / scale, projected.mean(axis=0) / scale, rng.random(len(scale)))

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        # Approximate the normal CDF so that the grid cells are roughly evenly populated.
        uniform = (1 + np.tanh(0.85 * (unit_vectors @ self.axes - self.centre))) / 2
        cells = (0.8 * uniform + 0.2 * self.shift) * (1 << _BITS)
        return hilbert_keys(cells.astype(np.uint8), _BITS)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        lower_bits = (1 << bit) - 1
        for axis in axes:
            invert_mask = (axis >> bit & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (invert_mask ^ lower_bits)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _search_segment(rows: pa.Table, radius: int, dim: int, top_k: int) -> pa.Table:
    """Compare a segment's queries (null ``ids``) with the points within ``radius`` blocks."""
    rows = rows.sort_by("block")
    queries = rows.filter(rows["ids"].is_null())
    points = rows.filter(rows["ids"].is_valid())
    query_blocks = queries["block"].to_numpy()
    point_blocks = points["block"].to_numpy()
    windows = [
        (
            query_blocks.searchsorted([b, b + 1]),
            point_blocks.searchsorted([b - radius, b + radius + 1]),
        )
        for b in np.unique(query_blocks)
    ]
    return _top_k_in_windows(queries, points, windows, dim, top_k)


def _top_k_in_windows(
    queries: pa.Table, points: pa.Table, windows: Sequence[tuple], dim: int, top_k: int
) -> pa.Table:
    """Return each query's ``top_k`` keys within its window, as `_CANDIDATES_SCHEMA` rows.

    A window pairs a (start, end) range of queries with the range of points to compare them with.
    """
    query_vecs, point_vecs = (
        normalize_rows(to_matrix(rows["vector"], dim)) for rows in (queries, points)
    )
    pairs = [np.empty((0, 2), dtype=np.int64)]
    for (query_start, query_end), (low, high) in windows:
        step = max(1, _SCORES_PER_PRODUCT // max(high - low, 1))
        for start in range(query_start, query_end, step) if high > low else ():
            approx_scores = (
                query_vecs[start : min(start + step, query_end)]
                @ point_vecs[low:high].T
            )
            kth = max(high - low - top_k, 0)
            thresholds = np.partition(approx_scores, kth, axis=1)[:, [kth]]
            pairs.append(
                np.argwhere(approx_scores >= thresholds - 1e-12) + [start, low]
            )
    pairs = np.concatenate(pairs)
    # Rescore element-wise to preserve ties: matrix products round differently from block to block.
    chunks = np.array_split(pairs, len(pairs) * dim // _SCORES_PER_PRODUCT + 1)
    scores = [
        (query_vecs[chunk[:, 0]] * point_vecs[chunk[:, 1]]).sum(axis=1)
        for chunk in chunks
    ]
    pair_idx, ids = flatten_lists(points["ids"].take(pairs[:, 1]))
    (query_idx, point_idx), scores = pairs[pair_idx].T, np.concatenate(scores)[pair_idx]
    order = np.lexsort((ids.to_numpy(), -scores, query_idx))
    top_idx = order[positions_in_runs(query_idx[order]) < top_k]
    return pa.table(
        {
            "asker": queries["point"].take(query_idx[top_idx]),
            "point": points["point"].take(point_idx[top_idx]),
            "id": ids.take(top_idx),
            "score": scores[top_idx],
        }
    )
