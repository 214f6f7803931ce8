"""Exact vector searches against loops over all pairs."""

import math
import os

import numpy as np
import pytest

from trackflow.llm.common import load
from trackflow.llm.hard_negatives import mine_hard_negatives
from trackflow.llm.pivot_search import nearest_by_pivots
from trackflow.llm.vector_grid import keep_best

SCHEMA = "vec_id long, embedding array<float>, label int, id int, row int, rank int, score int"


def whole(vector):
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def usable(rows, labelled=False):
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or vector is None or (labelled and label is None):
            continue
        if all(x is not None and math.isfinite(x) for x in vector):
            yield vec_id, whole(vector), label


def ranked(query, rows):
    scores = [(-sum(a * b for a, b in zip(query[1], v)), i) for i, v, _ in rows if i != query[0]]
    return [(i, -s) for s, i in sorted(scores)]


def nearest(rows, k):
    rows = list(usable(rows))
    return {
        (q[0], rank, i, score)
        for q in rows if q[0] % 5 == 0
        for rank, (i, score) in enumerate(ranked(q, rows)[:k], 1)
    }


def negatives(rows):
    rows, found = list(usable(rows, labelled=True)), set()
    for anchor in (r for r in rows if r[0] % 5 == 0):
        label = {i: x for i, _, x in rows}
        order = ranked(anchor, rows)
        other = [(i, s) for i, s in order if label[i] != anchor[2]]
        for positive, high in [x for x in order if label[x[0]] == anchor[2]][:5]:
            near = [(i, s) for i, s in other if 50 * high <= 100 * s <= 95 * high][:3]
            found |= {(anchor[0], positive, rank, i, high, s) for rank, (i, s) in enumerate(near, 1)}
    return found


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, copies that tie, a zero vector, large numbers, and rows that take no part."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + 0.4 * random.normal(size=8)).tolist(), k % 4) for k in range(150)]
    rows += [(k, rows[5][1], k % 2) for k in range(150, 190)]  # a group of copies
    rows += [(200, [0.0] * 8, 1), (201, [3000.0] * 8, 1), (202, [1.0, 2.0], 0), (205, [], 2)]
    rows += [(210, None, 1), (215, [None] + [1.0] * 7, 1), (220, [math.nan] * 8, 1), (225, [math.inf] + [0.0] * 7, 2)]
    rows += [(230, rows[3][1], None), (None, rows[3][1], 1)]
    rows = [(*r, 1, 2, 3, 4) for r in rows]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_pivots_find_the_exact_nearest(vectors):
    rows, table = vectors
    found = [tuple(r) for r in nearest_by_pivots(table, "vec_id % 5 = 0").collect()]
    assert len(found) == len(set(found)) and set(found) == nearest(rows, 5)


def test_fewer_rows_than_asked_for(spark, vectors):
    rows, _ = vectors
    table = spark.createDataFrame(rows[:4], SCHEMA)
    assert {tuple(r) for r in nearest_by_pivots(table, "vec_id % 5 = 0").collect()} == nearest(rows[:4], 5)
    assert nearest_by_pivots(table.limit(0), "true").isEmpty()
    assert nearest_by_pivots(table, "vec_id < 0").isEmpty()


def test_hard_negatives_equal_a_loop(spark, vectors):
    rows, table = vectors
    found = [tuple(r) for r in mine_hard_negatives(table, "vec_id % 5 = 0").collect()]
    assert len(found) == len(set(found)) and set(found) == negatives(rows)
    assert mine_hard_negatives(table.limit(0), "true").isEmpty()


def test_searches_of_a_whole_table(spark, data_root):
    table = load(spark, os.path.join(data_root, "odd"), "embeddings").select("vec_id", "embedding", "label")
    rows = [tuple(r) for r in table.collect()]
    assert {tuple(r) for r in nearest_by_pivots(table, "vec_id % 5 = 0").collect()} == nearest(rows, 5)
    assert {tuple(r) for r in mine_hard_negatives(table, "vec_id % 5 = 0").collect()} == negatives(rows)


def test_best_scores_stay_sorted():
    scores, ids = np.full((2, 2), -np.inf), np.zeros((2, 2), int)
    keep_best(scores, ids, np.array([1, 1, 1]), np.array([5.0, 7.0, 5.0]), np.array([9, 8, 3]))
    keep_best(scores, ids, np.array([1]), np.array([6.0]), np.array([4]))
    assert scores[1].tolist() == [7, 6] and ids[1].tolist() == [8, 4] and np.isinf(scores[0]).all()
