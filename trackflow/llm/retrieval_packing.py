"""Packing documents into training sequences by lexical retrieval.

Documents are spread over index shards by a MinHash of their tokens, so that
those that share rare vocabulary tend to meet. Each shard has an inverted index
and scores by BM25 with the token statistics of the whole corpus. A seed
document opens a sequence; the best-scoring unused neighbours fill it. The last
one is cut where the sequence is full, and its rest opens the next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm.common import BATCH_BYTES, bound_batches, stored
from trackflow.llm.word_tokens import WordEncoder
from trackflow.llm.wordhash import mix

#: Tokens and documents of one index shard, which one task holds in memory.
SHARD_TOKENS = 4_000_000
SHARD_DOCS = 4_000
#: Tokens in more than this share of a shard's documents have a full row of weights.
COMMON_SHARE = 0.1

_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The worker's own encoder, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _tokenizer(path: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        end = np.array([end_id], encoder.dtype).tobytes()
        order = mix(np.arange(encoder.size, dtype=np.uint64)).view(np.int64)
        for batch in batches:
            blocks = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0)) // BATCH_BYTES
            starts = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                part = batch.slice(start, stop - start)
                ids = [x + end for x in encoder.encode([t.as_py() or "" for t in part.column("text")])]
                places = [int(order[np.frombuffer(x, encoder.dtype)].min()) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(places, pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "place", "ids"],
                )
        # The worker lives on, and would keep what its largest block needed.
        pa.default_memory_pool().release_unused()

    return tokenize


def _document_counts(dtype: np.dtype, size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                docs[np.frombuffer(ids.as_py(), dtype)] += 1  # once for a token, however often it is there
        seen = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(docs[seen])], names=["token", "docs"])

    return count


def _terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of a document and how often it has each."""
    ids = np.sort(ids, kind="stable")  # a radix sort for 16-bit tokens
    starts = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]])
    return ids[starts[:-1]], starts[1:] - starts[:-1]


class ShardIndex:
    """Index over the unused documents of one shard, with BM25 weights.

    A rare token lists the documents that have it. A common one has a weight for
    each document, since whole rows add up faster than long lists.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float, k1=1.2, b=0.75):
        terms, owners, weights = [], [], []
        self.terms = []
        for k, ids in enumerate(docs):
            term, count = _terms(ids)
            norm = k1 * (1 - b + b * len(ids) / mean_length)
            self.terms.append(term)
            terms.append(term)
            owners.append(np.full(len(term), k))
            weights.append(idf[term] * count * (k1 + 1) / (count + norm))
        term, owner, weight = (np.concatenate(c) for c in (terms, owners, weights))
        common = np.flatnonzero(np.bincount(term, minlength=len(idf)) > COMMON_SHARE * len(docs))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(docs)))
        row = self.row[term]
        full, rare = row >= 0, np.flatnonzero(row < 0)
        self.rows[row[full], owner[full]] = weight[full]
        order = rare[np.argsort(term[rare], kind="stable")]
        self.owners, self.weights = owner[order], weight[order]
        self.starts = np.searchsorted(term[order], np.arange(len(idf) + 1))
        self.size, self.listed = len(docs), np.arange(len(docs))

    def forget_used(self, free: np.ndarray) -> None:
        """Drop the entries of used documents once they are an eighth of those listed."""
        if 8 * np.count_nonzero(free) > 7 * len(self.listed):
            return
        stay = free[self.owners]
        self.starts = np.concatenate([[0], np.cumsum(stay)])[self.starts]
        self.owners, self.weights = self.owners[stay], self.weights[stay]
        stay = free[self.listed]
        self.rows, self.listed = self.rows.compress(stay, axis=1), self.listed[stay]

    def neighbours(self, seed: int) -> np.ndarray:
        """The score of every unused document of the shard for the seed's terms."""
        terms = self.terms[seed]
        row = self.row[terms]
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms[row < 0]]
        owners = np.concatenate([self.owners[:0], *(self.owners[s] for s in spans)])
        weights = np.concatenate([self.weights[:0], *(self.weights[s] for s in spans)])
        total = np.zeros(len(self.listed))
        for k in row[row >= 0].tolist():
            total += self.rows[k]
        scores = np.zeros(self.size)
        scores[self.listed] = total
        return scores + np.bincount(owners, weights, self.size)


def fill_windows(index: ShardIndex, lengths: list[int], window: int, used: int) -> Iterator[tuple[int, int, int]]:
    """Documents as (number, start, length) pieces in the order of packing.

    used tokens of the first sequence are taken already. Pieces end where a
    sequence does. Documents without a token in common with any seed come last.
    """
    free = np.ones(len(lengths), bool)
    space, ranked = window - used, None
    for first in range(len(lengths)):
        k = first if free[first] else None
        while k is not None:
            free[k], start = False, 0
            while lengths[k] - start >= space:
                yield k, start, space
                start, space, ranked = start + space, window, None
            if start == lengths[k]:
                break  # it ended with its sequence
            yield k, start, lengths[k] - start
            space -= lengths[k] - start
            if ranked is None:  # it opened the sequence, so its neighbours follow
                index.forget_used(free)
                scores = index.neighbours(k)
                near = np.flatnonzero(free & (scores > 0))
                ranked = iter(near[np.argsort(-scores[near], kind="stable")].tolist())
            k = next((x for x in ranked if free[x]), None)
        else:
            ranked = None


def _packer(dtype: np.dtype, window: int, idf: np.ndarray, mean_length: float):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        sequence, used = partition << 32, 0

        def shard(ids: list, docs: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence, used
            rows = []
            lengths = [len(d) for d in docs]
            for k, start, length in fill_windows(ShardIndex(docs, idf, mean_length), lengths, window, used):
                piece = docs[k][start : start + length].astype("<u4")
                rows.append((ids[k], start, length, zlib.crc32(piece), lengths[k], sequence, used, piece.tobytes()))
                used += length
                if used == window:
                    sequence, used = sequence + 1, 0
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:7]), pa.array(columns[7], pa.binary())],
                names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        ids, docs, tokens, id_type = [], [], 0, None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for k, data in zip(batch.column("id").to_pylist(), batch.column("ids")):
                doc = np.frombuffer(data.as_py(), dtype)
                if docs and (tokens + len(doc) > SHARD_TOKENS or len(docs) == SHARD_DOCS):
                    yield shard(ids, docs)
                    ids, docs, tokens = [], [], 0
                ids.append(k)
                docs.append(doc)
                tokens += len(doc)
        if docs:
            yield shard(ids, docs)

    return pack


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The pieces of all documents in sequences of exactly window tokens.

    Only the last sequence of a task may be shorter. Columns: the id column,
    start and length of the piece in its document's tokens, ids_crc32 (of the
    ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset in the
    sequence, and ids, the piece itself as such numbers. A document is its tokens
    and end_id; an empty or NULL text is end_id alone. Rows that share an id are
    packed one by one. An empty table gives no pieces. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    id_type = dict(docs.dtypes)[id_col]
    encoder = _encoder(tokenizer_path)
    tokens = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _tokenizer(tokenizer_path, end_id), f"id {id_type}, place long, ids binary"
        ),
        "tokens",
    )
    counted = tokens.select("ids").mapInArrow(_document_counts(encoder.dtype, encoder.size), "token long, docs long")
    frequency = np.zeros(encoder.size)
    for token, n in counted.groupBy("token").agg(F.sum("docs")).collect():  # at most the vocabulary
        frequency[token] = n
    total, mean = tokens.agg(F.count("*"), F.avg(F.length("ids"))).first()
    idf = np.log1p((total - frequency + 0.5) / (frequency + 0.5))
    # The id splits documents of one place, so that copies fill many tasks.
    return (
        tokens.repartitionByRange("place", "id")
        .sortWithinPartitions("place", "id")
        .select("id", "ids")
        .mapInArrow(
            _packer(encoder.dtype, window, idf, (mean or 1) / encoder.dtype.itemsize),
            f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long,"
            " sequence_id long, offset long, ids binary",
        )
        .withColumnRenamed("id", id_col)
    )
