"""Merkle proofs against trees built in a loop."""

import hashlib

import pytest
from pyspark.sql import functions as F

from trackflow.llm import merkle_manifest
from trackflow.llm.merkle_manifest import digest, fold, merkle_proofs, proof_digest

COLUMNS = ["doc_id", "source", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[c] for c in COLUMNS)))


def tree(nodes, fanout):
    """The root, and for each node the digests beside its way there."""
    beside, at = [""] * len(nodes), {i: [i] for i in range(len(nodes))}
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for below in at[i]:
                    beside[below] += "".join(nodes[j] for j in run if j != i)
        at = {k: [x for i in run for x in at[i]] for k, run in enumerate(runs)}
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], beside


def expected(rows, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))):
        groups.setdefault(row["source"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r) for r in groups[g]], fanout) for g in order}
    root, upper = tree([trees[g][0] for g in order], fanout)
    return sorted(
        (repr(r["doc_id"]), leaf(r), trees[g][0], root, sha(beside + upper[k]))
        for k, g in enumerate(order)
        for r, beside in zip(groups[g], trees[g][1])
    )


def found(docs, fanout=3):
    proofs = merkle_proofs(docs, COLUMNS, fanout=fanout).withColumn("proof", proof_digest("path"))
    rows = proofs.withColumn("again", fold("leaf", "path")).collect()
    assert all(r["again"] == r["root"] for r in rows)
    return sorted((repr(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof"]) for r in rows)


def test_odd_rows(odd_documents):
    assert found(odd_documents) == expected(odd_documents.collect(), 3)


@pytest.mark.parametrize("fanout, broadcast, lookup", [(3, 8_000_000, 100_000), (2, 0, 7)])
def test_groups_of_many_sizes(spark, monkeypatch, fanout, broadcast, lookup):
    monkeypatch.setattr(merkle_manifest, "BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(merkle_manifest, "ROWS_PER_LOOKUP", lookup)
    sizes = {"a": 1, "b": 3, "é": 4, None: 10, "": 27, "B": 28, "hot": 300}
    rows = [(k * 1000 + i, g, "en", f"text {i}\n") for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    assert found(docs, fanout) == expected(docs.collect(), fanout)


def test_one_group_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", None, "x")], "doc_id long, source string, lang string, text string")
    row = merkle_proofs(docs, COLUMNS).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert merkle_proofs(docs.limit(0), COLUMNS).isEmpty()


def test_a_changed_copy_does_not_fold_to_the_root(odd_documents):
    changed = digest(*COLUMNS[:-1], F.concat("text", F.lit("!")))
    proofs = merkle_proofs(odd_documents.withColumn("copy", changed), COLUMNS, keep=("copy",))
    for row in proofs.select("leaf", "copy", (fold("copy", "path") == F.col("root")).alias("holds")).collect():
        assert row["holds"] == (row["leaf"] == row["copy"])  # NULL texts are unchanged
