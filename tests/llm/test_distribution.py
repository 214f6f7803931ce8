import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from trackflow.llm.range_sharding import assign_shards, write_shards
from trackflow.llm.retrieval_packing import ShardIndex, fill_windows, pack_by_retrieval
from trackflow.llm.source_mixing import cycle_weights, draw_mix, mix_plan, split_quotas, water_fill

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shards_are_even_gapless_and_repeatable(spark, odd_documents, prose):
    docs = spark.createDataFrame(
        [(k, prose(k % 40 if k < 300 else k, 5 + k % 50)) for k in range(900)], "doc_id long, text string"
    ).repartition(4)
    found = assign_shards(docs, shards=7, ranges=32)
    rows = found.collect()
    assert len(rows) == 900 and sorted(rows) == sorted(found.collect())
    bytes_, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == len(r.text.encode()) + 1
        bytes_[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(bytes_) == set(range(7))
    assert max(bytes_.values()) - min(bytes_.values()) < 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    odd = assign_shards(odd_documents)
    assert odd.columns[:-3] == odd_documents.columns and odd.columns[-3:] == ["_size", "_shard", "_slot"]
    assert odd.count() == odd_documents.count()
    assert assign_shards(odd_documents.limit(0)).count() == 0


def test_equal_rows_beyond_a_shard_are_kept_whole(spark):
    docs = spark.createDataFrame([(k, "the same text") for k in range(500)], "doc_id long, text string")
    assert set(Counter(r.shard for r in assign_shards(docs, shards=5).collect()).values()) == {100}
    repeated = spark.createDataFrame([(1, "the same row")] * 50, "doc_id long, text string")
    rows = assign_shards(repeated, shards=5).collect()
    assert Counter((r.shard, r.slot) for r in rows) == Counter((s, k) for s in range(5) for k in range(10))


def test_written_shards_hold_all_rows(spark, prose, tmp_path):
    docs = spark.createDataFrame([(k, prose(k, 20)) for k in range(60)], "doc_id long, text string")
    write_shards(assign_shards(docs, shards=3), str(tmp_path / "out"))
    assert sorted(p for p in os.listdir(tmp_path / "out") if p[0] == "s") == ["shard=0", "shard=1", "shard=2"]
    assert sorted(r.doc_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(60))


def test_water_fill_caps_and_shares_the_rest():
    sizes, weights = {"a": 100, "b": 10, "c": 100}, {"a": 3.0, "b": 1.0, "c": 2.0}
    targets = water_fill(sizes, weights, 300, 2)
    assert targets["b"] == 20 and targets["a"] == pytest.approx(168) and targets["c"] == pytest.approx(112)
    assert water_fill({"a": 0}, {"a": 1.0}, 0, 2) == {"a": 0.0}


def test_quotas_are_split_without_loss():
    dealt = np.array(split_quotas([100, 7, 0, 53], 8, seed=1))
    assert dealt.shape == (8, 4) and dealt.sum(axis=0).tolist() == [100, 7, 0, 53]
    assert dealt.sum(axis=1).tolist() == [20] * 8
    assert split_quotas([], 8, seed=1) == []


def test_mix_meets_targets_to_the_word(spark, odd_documents):
    weights = cycle_weights((3, 1, 2))
    plan = mix_plan(odd_documents, weights)
    new = plan.columns[-1]
    assert new == "_mix" and plan.columns[:-1] == odd_documents.columns
    rows = plan.collect()
    assert sorted(map(str, rows)) == sorted(map(str, plan.collect()))
    taken, targets, sizes = Counter(), {}, Counter()
    for r in rows:
        m = r[new]
        assert m["size"] == len(WORD.findall(r.text or "")) and 0 <= m.taken <= 2 * m["size"]
        assert m.taken == sum(d.words for d in m.draws)
        taken[r.source] += m.taken
        sizes[r.source] += m["size"]
        targets[r.source] = m.target
    assert set(targets) == {"a", "b", "c", None}
    assert targets == pytest.approx(water_fill(sizes, {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sizes.total(), 2))
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in targets)

    mixed = draw_mix(odd_documents, weights)
    assert mixed.columns == [*odd_documents.columns, "_shard", "order"]
    whole = {r.text for r in odd_documents.collect() if r.text}
    drawn = mixed.collect()
    assert sum(len(WORD.findall(r.text)) for r in drawn) == taken.total()
    cut = [r for r in drawn if r.text not in whole]
    assert len(cut) <= 4 and all(any(t.startswith(r.text) for t in whole) for r in cut)
    assert mix_plan(odd_documents.limit(0), weights).count() == 0


def test_placing_documents_counts_their_words_once(spark, odd_documents):
    plan = mix_plan(odd_documents, cycle_weights((3, 1, 2)))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


class _Ranked:
    """An index that puts documents in a fixed order."""

    def __init__(self, scores):
        self.scores = np.array(scores, float)

    def neighbours(self, seed):
        return self.scores

    def forget_used(self, free):
        pass


def test_windows_take_the_best_neighbours_and_stay_full():
    pieces = list(fill_windows(_Ranked([1, 2, 9, 3]), [4, 5, 3, 30], window=10, used=0))
    assert pieces[:2] == [(0, 0, 4), (2, 0, 3)]  # the seed, then its best neighbour
    assert pieces[2] == (3, 0, 3)  # cut where the sequence is full
    assert sum(n for *_, n in pieces) == 42
    at = 0
    for _, _, n in pieces:
        assert at % 10 + n <= 10
        at += n


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_give_back_every_document(odd_documents, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    packed = pack_by_retrieval(odd_documents, tokenizer_path, end_id=2, window=512)
    rows = packed.collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        documents[r.doc_id].append((r.doc_tokens, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in odd_documents.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        pieces = {start: data for n, start, data in documents[r.doc_id] if n == len(ids)}
        assert b"".join(pieces[k] for k in sorted(pieces)) == struct.pack(f"<{len(ids)}I", *ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 512
    assert pack_by_retrieval(odd_documents.limit(0), tokenizer_path, end_id=2).count() == 0


def test_word_cache_gives_the_tokenizers_ids(tokenizer_path):
    from trackflow.llm.word_tokens import WordEncoder

    texts = [
        "It's I'LL don't 's x's y' 12ab a1 ... ?!,' <|endoftext|> <|startoftext|>b",
        "a\x1cb c\x85d\xa0e", "Ωmega ΣΑΣ straße É é x² İI ı Å", "日本語 テスト。 été,", "", "THE the. (The) #the# ",
    ]
    encoder = WordEncoder(tokenizer_path)
    for text, data in zip(texts, encoder.encode(texts)):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(data, encoder.dtype).tolist() == want


def test_words_in_use_are_not_encoded_again(tokenizer_path, monkeypatch):
    """Made-up texts bring ever new words beside a few that all of them have."""
    import tokenizers

    from trackflow.llm import word_tokens

    encoded = Counter()

    class Counting:
        """The tokenizer or its model, counting the words it gets."""

        def __init__(self, real):
            self.real = real

        def __getattr__(self, name):
            found = getattr(self.real, name)
            if name == "model":
                return Counting(found)
            if name not in ("encode", "tokenize"):
                return found

            def count(word, **options):
                encoded[word] += 1
                return found(word, **options)

            return count

    real = tokenizers.Tokenizer.from_file(tokenizer_path)
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Tokenizer", (), {"from_file": lambda path: Counting(real)}))
    monkeypatch.setattr(word_tokens, "CACHED_WORDS", 40)
    encoder = word_tokens.WordEncoder(tokenizer_path)
    for k in range(30):
        text = "Common words, (in) common " + " ".join(f"new{k}x{n}" for n in range(15))
        want = real.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist() == want
    assert {"common", "words", "(in)"} <= set(encoded) and set(encoded.values()) == {1}


def test_neighbours_score_as_by_the_formula_without_lists_for_common_tokens():
    """Made-up documents: token 0 is in all, 1 to 4 in many, the others in few."""
    source = np.random.default_rng(5)
    docs = [np.concatenate([[0], source.integers(1, 5, 6), source.integers(5, 200, n)]).astype(np.uint16) for n in source.integers(1, 30, 60)]
    idf, mean = source.uniform(0.1, 3, 200), np.mean([len(d) for d in docs])
    index = ShardIndex(docs, idf, mean)
    assert len(index.owners) <= sum(len(set(d.tolist()) - {0, 1, 2, 3, 4}) for d in docs)

    def score(seed, doc):
        counts = [(t, np.count_nonzero(doc == t)) for t in set(seed.tolist())]
        return sum(idf[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(doc) / mean)) for t, n in counts)

    free = np.ones(len(docs), bool)
    for seed in range(0, len(docs), 3):
        free[seed : seed + 3] = False
        index.forget_used(free)
        want = [score(docs[seed], d) for d in docs]
        assert np.allclose(index.neighbours(seed)[free], np.array(want)[free])
