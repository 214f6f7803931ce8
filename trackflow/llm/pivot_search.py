"""Exact search for the highest inner products by elimination with pivots.

A few rows far apart from each other are the pivots, and a table keeps each
vector's distance to all of them. By the triangle inequality, two vectors are at
least as far apart as their distances to any pivot differ; the largest difference
bounds their inner product from above. A query takes its candidates in the order
of these bounds and stops when no bound reaches its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.common import stored
from trackflow.llm.vector_grid import keep_best, search_grid, usable, whole_numbers

PIVOTS = 16
PIVOT_SAMPLE = 2_000  # rows from which the pivots are chosen


def far_apart(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to n of the rows, each as far as can be from those before it."""
    chosen = [0]
    apart = ((rows - rows[0]) ** 2).sum(axis=1)
    while len(chosen) < n and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
    return rows[chosen]


def _distances(pivots: np.ndarray, scale: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_numbers(batch.column("vector"), scale, pivots.shape[1])
            squares = (rows**2).sum(axis=1)
            apart = squares[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
            to_pivots = pa.array(list(np.sqrt(np.maximum(apart, 0))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, to_pivots], names=[*batch.schema.names, "to_pivots"])

    return measure


class PivotSearcher:
    """The k best candidates so far for each query of a task."""

    def __init__(self, queries: pa.Table, k: int, scale: int, width: int):
        self.scale, self.width = scale, width
        self.ids, self.rows, self.squares, self.to_pivots = self._read(queries)
        self.scores = np.full((len(self.ids), k), -np.inf)
        self.found_ids = np.full((len(self.ids), k), np.iinfo(np.int64).max)

    def _read(self, batch: pa.RecordBatch | pa.Table):
        def column(name: str) -> pa.Array:
            values = batch.column(name)
            return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values

        rows = whole_numbers(column("vector"), self.scale, self.width)
        to_pivots = column("to_pivots").flatten().to_numpy().reshape(len(rows), -1)
        return column("id").to_numpy(), rows, (rows**2).sum(axis=1), to_pivots

    def see(self, candidates: pa.RecordBatch) -> None:
        ids, rows, squares, to_pivots = self._read(candidates)
        if max(squares.max(), self.squares.max()) < 2**24:
            rows = rows.astype(np.float32)  # holds such sums exactly
        to_pivots = np.ascontiguousarray(to_pivots.T)
        for q, query in enumerate(self.rows.astype(rows.dtype)):
            apart = np.abs(to_pivots - self.to_pivots[q][:, None]).max(axis=0)
            # Scores are whole numbers: half a point outweighs rounding.
            bounds = (self.squares[q] + squares - apart**2) / 2 + 0.5
            order = np.argsort(-bounds)
            at, step = 0, 256
            while at < len(order) and bounds[order[at]] >= self.scores[q, -1]:
                some = order[at : at + step]
                scores = rows[some] @ query
                good = (scores >= self.scores[q, -1]) & (ids[some] != self.ids[q])
                some, scores = some[good], scores[good].astype(float)
                keep_best(self.scores, self.found_ids, np.full(len(some), q), scores, ids[some])
                at, step = at + step, 4 * step

    def found(self) -> pa.RecordBatch:
        q, place = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[q]), pa.array(self.found_ids[q, place]), pa.array(self.scores[q, place].astype(np.int64))],
            names=["query_id", "id", "score"],
        )


def nearest_by_pivots(
    vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k rows with the highest inner product for each query, exactly.

    Each component x counts as floor(scale * x). is_query is an SQL condition on
    the columns of vectors: the rows to search for. Returns query_id, rank (from
    1), the id column and score; ties go to the smaller id. Rows without an id or
    a vector, or with a component that is NULL or not finite, take no part.
    Shorter vectors count as ending in zeros. Ids name rows: a query never finds
    its own id, and of several rows with a query's id the least vector is searched
    for. A repeated candidate is found as often as it stands in the table. Scores
    are exact while squared lengths stay below 2**52. Without queries, or
    without other rows, the result is empty.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
    )
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    schema = "query_id long, id long, score long"
    if not asking:
        found = spark.createDataFrame([], schema)
    else:
        sample = rows.orderBy(F.xxhash64("id"), "vector").limit(PIVOT_SAMPLE).select("vector").toArrow()
        pivots = far_apart(whole_numbers(sample.column("vector").combine_chunks(), scale, width), PIVOTS)
        table = rows.mapInArrow(_distances(pivots, scale), f"{', '.join(map(' '.join, rows.dtypes))}, to_pivots array<double>")
        table = stored(table, "pivot-table")
        queries = table.where("asks").groupBy("id").agg(F.min_by(F.struct("vector", "to_pivots"), "vector").alias("row"))
        found = search_grid(
            queries.select("id", "row.*"),
            table.select("id", "vector", "to_pivots"),
            (asking, n),
            lambda share: PivotSearcher(share, k, scale, width),
            schema,
        )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
