"""Hard negatives for contrastive training, from candidate lists shared by clusters of anchors.

The anchors of a task are clustered by direction. For each cluster the candidates
are sorted once, by the highest inner product that their length and their angle to
the cluster's centre allow with any member. Every member walks down that list and
leaves when nothing further on can still enter its results, which are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.common import stored
from trackflow.llm.vector_grid import keep_best, search_grid, usable, whole_numbers

CLUSTERS = 32
CLUSTERING_PASSES = 5
STEP = 1024  # candidates that a cluster's members take from their list at a time


def by_direction(rows: np.ndarray, n: int, passes: int) -> np.ndarray:
    """Number of the cluster of each row, by spherical k-means."""
    units = rows / np.maximum(np.linalg.norm(rows, axis=1), 1)[:, None]
    centres = units[:: -(-len(units) // n)]
    for _ in range(passes):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
    return (units @ centres.T).argmax(axis=1)


class ListWalker:
    """The best candidates so far in each score window of a task's anchors.

    An anchor has a window for each of its positives, or else one for all scores.
    """

    def __init__(self, anchors: pa.Table, k: int, same_label: bool, percent: tuple[int, int], scale: int, width: int):
        self.k, self.same_label, self.scale, self.width = k, same_label, scale, width
        anchors = anchors.combine_chunks().to_batches()[0]
        self.ids, self.labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        self.rows = whole_numbers(anchors.column("vector"), scale, width)
        self.lengths = np.linalg.norm(self.rows, axis=1)
        positives = anchors.column("positive_scores").to_pylist()
        slots = max(map(len, positives))
        self.low, self.high = np.full((slots, len(self.ids)), np.inf), np.full((slots, len(self.ids)), -np.inf)
        for anchor, scores in enumerate(positives):
            for slot, score in enumerate(scores):
                if score is None:
                    self.low[slot, anchor], self.high[slot, anchor] = -np.inf, np.inf
                else:
                    self.low[slot, anchor] = -(-percent[0] * score // 100)
                    self.high[slot, anchor] = percent[1] * score // 100
        self.scores = np.full((slots, len(self.ids), k), -np.inf)
        self.found_ids = np.full((slots, len(self.ids), k), np.iinfo(np.int64).max)
        cluster = by_direction(self.rows, CLUSTERS, CLUSTERING_PASSES)
        self.clusters = [np.nonzero(cluster == c)[0] for c in np.unique(cluster)]

    def see(self, candidates: pa.RecordBatch) -> None:
        ids, labels = candidates.column("id").to_numpy(), candidates.column("label").to_numpy()
        rows = whole_numbers(candidates.column("vector"), self.scale, self.width)
        lengths = np.linalg.norm(rows, axis=1)
        if max(lengths.max(), self.lengths.max()) < 2**12:
            rows = rows.astype(np.float32)  # holds the sums of such products exactly
        for members in self.clusters:
            self._walk(members, ids, labels, rows, lengths)

    def _walk(self, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> None:
        centre = (self.rows[members] / np.maximum(self.lengths[members], 1)[:, None]).sum(axis=0)
        centre /= max(np.linalg.norm(centre), 1e-9)

        def angle(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
            return np.arccos(np.clip(vectors @ centre / np.maximum(norms, 1), -1, 1))

        spread = angle(self.rows[members], self.lengths[members]).max()
        # An angle near zero is only known to some 1e-7; 1e-6 outweighs that.
        bounds = lengths * np.cos(np.maximum(angle(rows, lengths) - spread - 1e-6, 0))
        order = np.argsort(-bounds)
        for at in range(0, len(order), STEP):
            some = order[at : at + STEP]
            wanted = np.maximum(self.low[:, members], self.scores[:, members, -1])
            # Scores are whole numbers: half a point outweighs rounding.
            members = members[(wanted <= bounds[some[0]] * self.lengths[members] + 0.5).any(axis=0)]
            if not len(members):
                break
            scores = self.rows[members].astype(rows.dtype) @ rows[some].T
            fits = (labels[some] == self.labels[members, None]) == self.same_label
            fits &= ids[some] != self.ids[members, None]
            for slot in range(len(self.low)):
                wanted = np.maximum(self.low[slot, members], self.scores[slot, members, -1])
                a, c = np.nonzero(fits & (scores >= wanted[:, None]) & (scores <= self.high[slot, members, None]))
                keep_best(self.scores[slot], self.found_ids[slot], members[a], scores[a, c].astype(float), ids[some[c]])

    def found(self) -> pa.RecordBatch:
        slot, anchor, place = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(self.ids[anchor]),
                pa.array(slot.astype(np.int32)),
                pa.array(self.found_ids[slot, anchor, place]),
                pa.array(self.scores[slot, anchor, place].astype(np.int64)),
            ],
            names=["anchor_id", "slot", "id", "score"],
        )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives, exactly.

    A score is the inner product with the anchor, each component x counting as
    floor(scale * x); higher comes first, ties by smaller id. An anchor's
    positives are the first rows of its own label. Negatives are the first rows
    of other labels whose score is between the two percentages of the positive's
    score: near the anchor, but not so near that the label is probably wrong.
    is_anchor is an SQL condition on the columns of vectors; labels are integers. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id, label or vector, or with a component that is NULL or not
    finite, take no part. Shorter vectors count as ending in zeros. A row with an
    anchor's id is never its own positive or negative; of several rows with an
    anchor's id, the least label and vector stand for it, while a repeated
    candidate counts each time. Scores are exact while squared lengths stay below
    2**52. Anchors without positives, or without negatives in range, have no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"),
        F.coalesce(F.expr(is_anchor), F.lit(False)).alias("asks"),
    )
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    schema = "anchor_id long, slot int, id long, score long"

    def search(anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        if not asking:
            return spark.createDataFrame([], schema)
        none = F.lit(None).cast("array<long>").alias("positive_scores")
        return search_grid(
            anchors,
            rows.select("id", "label", "vector", none),
            (asking, n),
            lambda share: ListWalker(share, k, same_label, percent, scale, width),
            schema,
        )

    def first(k: int, *of: str) -> Column:
        return F.row_number().over(Window.partitionBy(*of).orderBy(F.desc("score"), "id"))

    everything = F.array(F.lit(None).cast("long")).alias("positive_scores")
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    found = search(anchors.select("*", everything), positives, True).withColumn("place", first(positives, "anchor_id"))
    chosen = stored(found.where(F.col("place") <= positives), "positives")
    scores = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("ranked"))
    anchors = anchors.join(scores, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", F.col("ranked.score").alias("positive_scores")
    )
    found = search(anchors, negatives, False).withColumn("rank", first(negatives, "anchor_id", "slot"))
    return (
        found.where(F.col("rank") <= negatives).alias("n")
        .join(chosen.alias("p"), (F.col("n.anchor_id") == F.col("p.anchor_id")) & (F.col("n.slot") == F.col("p.place") - 1))
        .select(
            "n.anchor_id",
            F.col("p.id").alias("positive_id"),
            "rank",
            F.col("n.id").alias("negative_id"),
            F.col("p.score").alias("positive_score"),
            F.col("n.score").alias("negative_score"),
        )
    )
