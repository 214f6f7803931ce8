"""Exact searches of a query set against all rows of a vector table, on a grid of tasks.

The queries are dealt to the rows of a grid and the candidates to its columns, so
that each pair meets in one task. A task holds its share of the queries, streams
its candidates past them in batches and returns only the best for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_PER_TASK = 65_536
CANDIDATES_PER_TASK = 4_000_000


class Searcher(Protocol):
    """What a task does with its share of the queries."""

    def see(self, candidates: pa.RecordBatch) -> None: ...

    def found(self) -> pa.RecordBatch: ...


def usable(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )


def whole_numbers(column: pa.Array, scale: int, width: int) -> np.ndarray:
    """A row floor(scale * x) for each vector; short vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(float))
    return rows


def keep_best(
    scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> None:
    """Enter new finds into tables of the best scores and their ids, in place.

    Each row of the tables is sorted: higher scores first, ties by smaller id.
    """
    if not len(rows):
        return
    k = scores.shape[1]
    touched = np.unique(rows)
    rows = np.concatenate([np.repeat(touched, k), rows])
    new_scores = np.concatenate([scores[touched].ravel(), new_scores])
    new_ids = np.concatenate([ids[touched].ravel(), new_ids])
    order = np.lexsort((new_ids, -new_scores, rows))
    rows = rows[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    best = place < k
    scores[rows[best], place[best]] = new_scores[order[best]]
    ids[rows[best], place[best]] = new_ids[order[best]]


def _in_task(start: Callable[[pa.Table], Searcher]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, searcher = [], None
        for batch in batches:
            n = batch.column("is_candidate").false_count  # queries come first
            if n:
                queries.append(batch.slice(0, n))
            if n < len(batch) and queries:
                searcher = searcher or start(pa.Table.from_batches(queries).combine_chunks())
                searcher.see(batch.slice(n))
        if searcher:
            yield searcher.found()

    return run


def search_grid(
    queries: DataFrame, candidates: DataFrame, sizes: tuple[int, int], start: Callable[[pa.Table], Searcher], schema: str
) -> DataFrame:
    """What the searchers find, a result for each query from each grid column.

    Both tables have the same columns, id among them, in the same order; sizes are
    their numbers of rows. start makes a searcher from a task's queries.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    down = -(-sizes[0] // QUERIES_PER_TASK) or 1
    across = max(-(-sizes[1] // CANDIDATES_PER_TASK), -(-2 * cores // down))

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    dealt_queries = queries.select("*", F.lit(False).alias("is_candidate"), dealt(down).alias("row"), spread(across).alias("column"))
    dealt_candidates = candidates.select(
        "*", F.lit(True).alias("is_candidate"), spread(down).alias("row"), dealt(across).alias("column")
    )
    return (
        dealt_queries.union(dealt_candidates)
        .repartitionById(down * across, F.col("row") * across + F.col("column"))
        .sortWithinPartitions("is_candidate")
        .drop("row", "column")
        .mapInArrow(_in_task(start), schema)
    )
