import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from trackflow.llm.common import connected_components
from trackflow.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates, grow_directory
from trackflow.llm.near_duplicates import HALVES, bit_sketch, drop_near_duplicates, half_keys, near_duplicates


def _same(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates_match_a_plain_grouping(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[_same(text)].append(doc_id)
    want = [
        (
            doc_id,
            min((i for i in groups[_same(text)] if i is not None), default=None),
            len(groups[_same(text)]),
            hashlib.sha256(_same(text).encode()).hexdigest(),
        )
        for doc_id, text in rows
    ]
    found = exact_duplicates(odd_documents, capacity=3).collect()
    got = [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_drop_exact_duplicates_keeps_one_whole_row_of_each_text(odd_documents):
    kept = drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    rows = kept.collect()
    assert len({_same(r.text) for r in rows}) == len(rows)
    assert {_same(r.text) for r in rows} == {_same(r.text) for r in odd_documents.collect()}


def test_directory_splits_full_buckets_only():
    counts = {0b000: 5, 0b100: 5, 0b010: 1, 0b001: 1}
    assert grow_directory(counts, 6, 3) == [(0b000, 3), (0b001, 1), (0b010, 2), (0b100, 3)]
    assert grow_directory({0: 50}, 6, 3) == [(0, 3), (1, 1), (2, 2), (4, 3)]  # one hash can't be split
    assert grow_directory({}, 6, 3) == [(0, 0)]


def test_components_join_long_paths(spark):
    numbers = list(range(60))
    random.Random(1).shuffle(numbers)
    links = list(zip(numbers[:40], numbers[1:41])) + [(numbers[50], numbers[51]), (3, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert all(found.get(n, min(numbers[:41])) == min(numbers[:41]) for n in numbers[:41])
    low, high = sorted(numbers[50:52])
    assert found[high] == low and not set(numbers[52:]) & set(found)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _brute_force(rows, percent):
    """Every pair compared; the smallest id that each row can reach."""
    sets = [_shingles(r.text) for r in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    ids = defaultdict(list)
    for k, r in enumerate(rows):
        ids[label[k]].append(r.doc_id)
    found = [
        (r.doc_id, len(sets[k]), min((i for i in ids[label[k]] if i is not None), default=None))
        for k, r in enumerate(rows)
    ]
    return sorted(found, key=str)


def _found(result):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in result.collect()), key=str)


def test_near_duplicates_match_brute_force(spark, odd_documents, prose):
    assert _found(near_duplicates(odd_documents)) == _brute_force(odd_documents.collect(), 80)
    # Made-up families: each copy changes a few words of one text, so that some
    # copies are linked only through others.
    source, rows = random.Random(5), []
    for family in range(6):
        base = prose(1000 + family, 200).split()
        for _ in range(25):
            words = list(base)
            for _ in range(source.randint(0, 5)):
                words[source.randrange(200)] = f"new{source.random()}"
            rows.append((len(rows), " ".join(words).title()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert _found(near_duplicates(docs, min_percent=85)) == _brute_force(docs.collect(), 85)


def test_sets_that_are_near_enough_hardly_ever_miss_each_other():
    random, missed = np.random.default_rng(8), 0
    for _ in range(4000):  # 80 of 100 shingles are shared
        pool = random.integers(0, 2**63, 100, dtype=np.uint64)
        same = half_keys(pool[:90]) == half_keys(np.concatenate([pool[:80], pool[90:]]))
        missed += not (same[:HALVES].any() and same[HALVES:].any())
    assert missed <= 6  # 1.5 are expected


def test_sketches_never_differ_more_than_their_sets():
    random = np.random.default_rng(5)
    for size in (1, 40, 3000):
        pool = random.integers(0, 2**63, 2 * size, dtype=np.uint64)
        for _ in range(50):
            a, b = (pool[random.random(len(pool)) < 0.7] for _ in range(2))
            bits = np.bitwise_count((bit_sketch(a) ^ bit_sketch(b)).view(np.uint64)).sum()
            assert bits <= len(np.setxor1d(a, b))


def test_drop_near_duplicates_keeps_one_of_each_component(odd_documents):
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    rows = kept.collect()
    with_words = [r for r in rows if _shingles(r.text)]
    reached = {x[2] for x in _brute_force([r for r in odd_documents.collect() if _shingles(r.text)], 80)}
    assert len(with_words) == len({_same(r.text) for r in with_words})
    assert {r.doc_id for r in with_words} == reached
    assert len(rows) - len(with_words) == 4  # documents without words all stay


def test_empty_tables(odd_documents):
    none = odd_documents.limit(0)
    for operator in (exact_duplicates, drop_exact_duplicates, near_duplicates, drop_near_duplicates):
        assert operator(none).count() == 0
