"""Classifier chains for toxicity.

The categories are predicted one after the other. Each has a linear model over
hashed words that also gets the probabilities of the categories before it. In
training these come from models that have not seen the document, so that a later
model learns how far the earlier ones can be trusted on new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm.common import free_name
from trackflow.llm.wordhash import letter_hashes

BITS = 18  # of a word's hash that number its feature
FOLDS = 3
ALWAYS = 2**BITS  # a feature that every document has


def features(text: bytes) -> np.ndarray:
    """Numbers of the document's distinct words, case and punctuation aside."""
    words = np.unique(letter_hashes(text) >> np.uint64(64 - BITS)).astype(np.int32)
    return np.append(words, np.int32(ALWAYS))


@dataclass
class Linear:
    """Logistic regression over words and the chain's earlier probabilities."""

    words: np.ndarray
    chain: np.ndarray

    def predict(self, flat: np.ndarray, starts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probability for documents whose features lie end to end from starts."""
        score = np.add.reduceat(self.words[flat], starts) + earlier @ self.chain
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def telling_words(flat: np.ndarray, label: np.ndarray, owner: np.ndarray, min_docs: int, least: float) -> np.ndarray:
    """Which features go with the label, by a chi-square statistic of at least least."""
    rate, seen = label.mean(), np.bincount(flat, minlength=ALWAYS + 1)
    excess = np.bincount(flat, label[owner], ALWAYS + 1) - seen * rate
    telling = (seen >= min_docs) & (excess**2 > least * (seen * rate * (1 - rate) + 1e-9))
    telling[ALWAYS] = True
    return telling


def fit_linear(
    docs: list[np.ndarray],
    earlier: np.ndarray,
    label: np.ndarray,
    steps: int = 100,
    min_docs: int = 5,
    least_chi_square: float = 15.0,
    l2: float = 1e-5,
) -> Linear:
    """Fit by accelerated gradient steps, each weight's as long as is safe for it.

    Only words that are tied to the label take part, so that the thousands of
    others of a long document don't drown them.
    """
    flat = np.concatenate(docs)
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    telling = telling_words(flat, label, owner, min_docs, least_chi_square)[flat]
    flat, owner = flat[telling], owner[telling]
    starts = np.searchsorted(owner, np.arange(len(docs)))
    size = np.bincount(owner) + earlier.sum(axis=1)
    # The curvature along a weight is at most a quarter of its documents' sizes.
    curve = np.append(np.bincount(flat, size[owner], ALWAYS + 1), earlier.T @ size) / (4 * len(docs)) + l2
    weights = last = np.zeros(len(curve))
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - last)
        model = Linear(ahead[: ALWAYS + 1], ahead[ALWAYS + 1 :])
        error = (model.predict(flat, starts, earlier) - label) / len(docs)
        slope = np.append(np.bincount(flat, error[owner], ALWAYS + 1), earlier.T @ error) + l2 * ahead
        weights, last = ahead - slope / curve, weights
    return Linear(weights[: ALWAYS + 1], weights[ALWAYS + 1 :])


@dataclass
class ToxicityChain:
    """Fitted models in the order of the chain."""

    categories: list[str]
    models: list[Linear]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text, a column for each category."""
        docs = [features(text) for text in texts]
        starts = np.cumsum([0, *map(len, docs)])[:-1]
        found = np.zeros((len(texts), 0))
        for model in self.models:
            found = np.column_stack([found, model.predict(np.concatenate(docs), starts, found)])
        return found

    def predict(self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
        """Every document with the struct column toxicity.

        It has p_<category>, the probability, and <category>, the decision, for each
        category. NULL and empty texts get what the models say of no words. The
        column gets underscores if docs has its name; an empty table stays empty.
        """
        fields = ", ".join(f"p_{c} double, {c} boolean" for c in self.categories)
        chain = docs.sparkSession.sparkContext.broadcast(self)  # a few MB at any data size

        @F.pandas_udf(fields)
        def judge(texts):  # a Series of texts gives a frame of these columns
            import pandas as pd

            parts = [np.zeros((0, len(chain.value.categories)))]
            for at in range(0, len(texts), 500):
                parts.append(chain.value.probabilities([(t or "").encode() for t in texts[at : at + 500]]))
            columns = {}
            for k, category in enumerate(chain.value.categories):
                p = np.concatenate(parts)[:, k]
                columns |= {f"p_{category}": p, category: p >= threshold}
            return pd.DataFrame(columns)

        return docs.withColumn(free_name(docs, "toxicity"), judge(F.col(text_col)))


def train(texts: list[np.ndarray], labels: np.ndarray, folds: np.ndarray, categories: list[str]) -> ToxicityChain:
    """The chain for documents given by their features, with a label column per category."""
    models, earlier = [], np.zeros((len(texts), 0))
    for k in range(len(categories)):
        label = labels[:, k]
        models.append(fit_linear(texts, earlier, label))
        if k + 1 == len(categories):
            break
        unseen = np.zeros(len(texts))
        for fold in np.unique(folds):
            own, others = np.flatnonzero(folds == fold), np.flatnonzero(folds != fold)
            model = fit_linear([texts[i] for i in others], earlier[others], label[others]) if len(others) else models[k]
            docs = [texts[i] for i in own]
            starts = np.cumsum([0, *map(len, docs)])[:-1]
            unseen[own] = model.predict(np.concatenate(docs), starts, earlier[own])
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(categories, models)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(text.as_py() or b"") for text in batch.column("text")]
        columns = [pa.array(found, pa.list_(pa.int32())), batch.column("fold"), batch.column("labels")]
        yield pa.RecordBatch.from_arrays(columns, names=["words", "fold", "labels"])


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    max_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityChain:
    """Fit the chain on labelled documents, at most max_rows of them.

    labels has the id column and a 0/1 column for each category. Rows with a NULL
    are left out, an id counts once, and beyond max_rows those with the smallest id
    hashes are taken. Their features come to the driver, which fits the models.
    Without any labelled document every probability is one half.
    """
    known = labels.select(id_col, *categories).dropna().groupBy(id_col).agg(
        F.array(*[F.max(c).cast("double") for c in categories]).alias("labels")
    )
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    sample = docs.join(F.broadcast(known), id_col).select(  # max_rows short rows
        F.col(text_col).cast("binary").alias("text"),
        F.pmod(F.xxhash64(F.lit(1), id_col), F.lit(FOLDS)).cast("int").alias("fold"),
        "labels",
    )
    rows = (
        sample.mapInArrow(_features, "words array<int>, fold int, labels array<double>").limit(max_rows).toArrow()
    )
    if not rows.num_rows:
        return ToxicityChain(categories, [Linear(np.zeros(ALWAYS + 1), np.zeros(k)) for k in range(len(categories))])
    texts = [words.values.to_numpy() for words in rows["words"]]
    return train(texts, np.array(rows["labels"].to_pylist()), rows["fold"].to_numpy(), categories)
