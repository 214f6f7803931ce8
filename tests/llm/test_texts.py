import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from trackflow.llm.chunk_dedup import chunks, remove_repeated_passages
from trackflow.llm.html_text import extract_text, visible_text
from trackflow.llm.line_quality import clean_lines, examine, failed_rule, judge_lines
from trackflow.llm.line_runs import extend, remove_repeated_lines
from trackflow.llm.toxicity_chain import fit_chain


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<p>b  c", "a\n\nb c"),
        ("<ul><li>x<ul><li>y</ul><li>z</ul>", "- x\n  - y\n- z"),
        ("<ol start=3><li>q<li>r</ol>", "3. q\n4. r"),
        ("<table><tr><th>Name<th>N<tr><td>long name<td>5</table>", "Name       N\nlong name  5"),
        ("<table><tr><td>a<br>b<td>c</table>", "a  c\nb"),
        ("<div hidden>no</div><div style='display: none'>no<p>no</div><span>yes</span>", "yes"),
        ("<head><title>no</title></head><body><script>'</p>' no</script>yes<noscript>no</noscript>", "yes"),
        ("<html><head><title>no</title><p>Text", "Text"),
        ("<head>\n<meta charset=utf-8><noscript><p>no</noscript><style>no</style>\nText <b>on</b>", "Text on"),
        ("<pre>a\n  b</pre>c<br>d", "a\n  b\n\nc\nd"),
        ("x &lt;b&gt; &amp;amp; <!-- no --> y", "x <b> &amp; y"),
        ("<div>a</div></p></table><b>b</b> <i>c", "a\nb c"),
        ("<p>cut off <a href='x", "cut off <a href='x"),
        ("", ""),
    ],
)
def test_pages_read_as_in_a_browser(html, text):
    assert visible_text(html) == text


def test_deep_and_long_pages_and_null(spark):
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    rows = [(1, None, 0), (2, deep, 0), (3, "<p>" + "word " * 100_000, 0)]
    found = extract_text(spark.createDataFrame(rows, "page_id int, html string, text int"))
    got = {r.page_id: r._text for r in found.collect()}
    assert got[1] is None and got[2] == "x" and len(got[3]) == 499_999


def _counts(text):
    """The base counts, worked out with plain strings."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often, inside = Counter(windows), set()
    for k, w in enumerate(windows):
        if often[w] > 1:
            inside |= set(range(k, k + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
    }


def test_base_counts_match_plain_ones():
    source = random.Random(3)
    for _ in range(200):
        text = "".join(source.choice(["a ", "b ", "é# ", "\n", "x\x85y\t", "c|", " "]) for _ in range(source.randint(0, 80)))
        found = examine(text, 40)
        assert {k: found[k] for k in _counts(text)} == _counts(text)


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("A plain sentence stands here.", None),
        ("It was seen. Call +1 (228) 555-0305", None),
        ("Home | News | Sport | About", "navigation"),
        ("This%%% line*** is### full&&& of$$$ signs.", "symbols"),
        ("BUY NOW!! ONLY TODAY!!", "shouting"),
        ("All rights reserved.", "boilerplate"),
        ("words without any end", "punctuation"),
    ],
)
def test_line_rules(line, rule):
    assert failed_rule(line, len(line.split())) == rule


def test_bad_lines_go_and_bad_documents_too(spark, odd_documents):
    good = "The first sentence has some words. The second one has a few more."
    texts = [f"{good}\nAll rights reserved.", f"{good}\n" + "Home | News | Sport | About | " * 1 + " | ".join("abcdefghijklmnop"), good]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    assert sorted(clean_lines(docs).collect()) == [(0, good), (2, good)]
    judged = judge_lines(odd_documents)
    assert judged.columns[-1] == "_quality" and judged.count() == odd_documents.count()
    assert not judged.where("text is null and _quality.kept").count()
    assert clean_lines(odd_documents.limit(0)).count() == 0


def test_extension_finds_whole_runs_once():
    own, other = np.array([9, 1, 2, 3, 4, 8]), np.array([1, 2, 3, 4, 7])
    assert extend(own, other, [(2, 1), (3, 2)]) == [(1, 5)]
    assert extend(own, np.array([1, 2]), [(1, 0)]) == []  # two lines are too few


def test_later_runs_of_lines_are_deleted(spark, odd_documents):
    run = [f"Shared line {k}." for k in range(4)]
    rows = [
        (1, "\n".join(["Own start.", *run, "Own end."])),
        (2, "\n".join(["Before.", *(f"  {x}" for x in run[:2]), "", *run[2:], "After."])),
        (3, "\n".join([run[0], "Between.", run[1], run[2]])),
        (4, "\n".join([*"abc", "x", *"abc"])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.lines for r in remove_repeated_lines(docs).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert got[2].text == "Before.\n\nAfter." and got[2].removed == [1, 2, 4, 5]
    assert got[4].text == "a\nb\nc\nx" and got[4].n_lines == 7
    odd = remove_repeated_lines(odd_documents)
    assert odd.columns[-1] == "_lines" and odd.count() == odd_documents.count()
    assert not odd.where("not (_lines.text <=> text)").count()
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def _without_repeats(texts):
    """Lines left when each three that stood somewhere before are deleted."""
    seen, left = set(), []
    for lines in texts:
        gone = set()
        for k in range(len(lines) - 2):
            if lines[k : k + 3] in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(lines[k : k + 3])
        left.append("\n".join(x for k, x in enumerate(lines) if k not in gone))
    return left


def test_runs_are_found_where_their_first_lines_stood_elsewhere_before(spark):
    source = random.Random(7)
    texts = []
    for k in range(40):  # two lines stand before another third line, then twice before the same
        a, b, x, c = (f"{name}{k}" for name in "abxc")
        texts += [(a, b, x), (a, b, c), (a, b, c)]
    texts += [tuple(source.choices("pqrst", k=source.randint(1, 12))) for _ in range(60)]
    docs = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.lines.text for r in remove_repeated_lines(docs).collect()}
    assert [found[k] for k in range(len(texts))] == _without_repeats(texts)


def test_chunks_cover_the_text_and_survive_insertions(prose):
    text = prose(1, 500).encode()
    starts, ends, digests = chunks(text)
    assert starts[0] == 0 and ends[-1] == len(text) and (starts[1:] == ends[:-1]).all()
    moved = chunks(b"something put in before " + text)[2]
    assert len(set(digests) - set(moved)) <= 2
    assert len(chunks(b"")[0]) == 0


def test_shared_passages_stay_in_the_first_document_only(spark, odd_documents, prose):
    passages = [prose(500 + k, 60) for k in range(40)]
    rows = [(k, f"{prose(k, 30 + k)} {passages[k % 40]} {prose(900 + k, 25)}") for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.dedup for r in remove_repeated_passages(docs).collect()}
    texts = dict(rows)
    assert all(found[k].text == texts[k] and not found[k].spans for k in range(40))
    caught = [k for k in range(40, 120) if found[k].removed_words]
    assert len(caught) >= 78 and all(found[k].repeats_of == [k % 40] for k in caught)
    for k in caught:  # nothing but the passage goes
        assert texts[k].split()[: 25 + k] == found[k].text.split()[: 25 + k]
        assert found[k].removed_words <= 62
    odd = remove_repeated_passages(odd_documents)
    assert odd.columns[-1] == "_dedup" and odd.count() == odd_documents.count()
    assert {r.doc_id for r in odd.where("size(_dedup.spans) > 0").collect()} == {7}
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_removed_passages_stand_whole_in_one_earlier_document(spark, prose):
    """Made-up texts put together from shared sentences, so that neighbours come from many documents."""
    source = random.Random(6)
    sentences = [prose(2000 + k, 14) for k in range(60)]
    rows = [(k, " ".join(source.choices(sentences, k=source.randint(1, 12)))) for k in range(150)]
    rows += [(150 + k, " ".join([prose(5000 + k, 20), rows[k][1], prose(6000 + k, 20)])) for k in range(50)]
    texts = {k: text.encode() for k, text in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeated_passages(docs).collect()
    removed = 0
    for r in found:
        assert all(k < r.doc_id for k in r.dedup.repeats_of)
        for start, length in r.dedup.spans:
            removed += 1
            passage = texts[r.doc_id][start : start + length]
            assert any(passage in texts[k] for k in r.dedup.repeats_of)
    assert removed > 150
    assert all(r.dedup.removed_words for r in found if r.doc_id >= 150 and len(texts[r.doc_id - 150]) > 300)


def test_chain_learns_and_judges_held_out_documents(spark, odd_documents, prose):
    # Made-up insults stand for toxic words; all of them come with shouting.
    rows, labels = [], []
    for k in range(900):
        rude, loud = k % 3 == 0, k % 3 == 0 or k % 7 == 0
        text = prose(k, 40) + " blorp" * rude + " LOUD!" * loud
        rows.append((k, text))
        labels.append((k, int(loud), int(rude)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels[:600] + [(1, None, 1)] + labels[:5], "doc_id long, loud int, rude int")
    chain = fit_chain(docs, known, ["loud", "rude"])
    assert len(chain.models[1].chain) == 1
    found = {r.doc_id: r.toxicity for r in chain.predict(docs).collect()}
    right = sum(found[k].rude == bool(rude) and found[k].loud == bool(loud) for k, loud, rude in labels[600:])
    assert right >= 290
    assert chain.predict(odd_documents).count() == odd_documents.count()
    assert chain.predict(docs.limit(0)).count() == 0
    untrained = fit_chain(docs, known.limit(0), ["loud", "rude"]).predict(docs.limit(1)).first()
    assert untrained.toxicity.p_rude == 0.5


@pytest.mark.parametrize(
    "page, text",
    [
        ("<table><form><tr><td>Name<td>x</form></table>", "Name  x"),
        ("<table><tr><form><td>a</td><td>b</td></form></tr><tr><td>cc<td>d</table>", "a   b\ncc  d"),
        ("<div><table><tr><td>a</div><td>b<tr><td>cc<td>d</table>e</div>", "a   b\ncc  d\n\ne"),
        ("<p title=it's>Hello</p><p>don't</p><p>World</p>", "Hello\n\ndon't\n\nWorld"),
        ("<a title='1 > 0' href = \"x>y\">link</a>", "link"),
        ("<table><tr><td colspan=2>a<td>b<tr><td>1<td>2<td>3</table>", "a     b\n1  2  3"),
        ("<div><td>a</td><td>b</td></div>", "a\nb"),
        ("x <!-- never closed <p>y", "x"),
    ],
)
def test_misplaced_markup_loses_no_text(page, text):
    assert visible_text(page) == text


def test_unclosed_tags_take_linear_time():
    start = time.perf_counter()
    assert visible_text("<a b " * 200_000).count("b") == 200_000
    assert time.perf_counter() - start < 5
