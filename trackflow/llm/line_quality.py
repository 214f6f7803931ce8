"""Line-first cleaning of documents.

Every line is judged by itself: a line without a sentence end, a navigation bar,
shouted or symbol-ridden text, and page boilerplate fail and are removed. A
document that loses too many of its words that way is rejected as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm.common import WORD, bound_batches, free_name
from trackflow.llm.wordhash import sequence_hashes, word_hashes

_WORD = re.compile(WORD)
_SENTENCE_END = re.compile(r"[.!?:;…。！？](?=[\s\"'”’»)\]]|$)")
_SEPARATORS = ("|", "»", "›", "•", "·", ">")
_SYMBOLS = "#*$%&|<>"
# Phrases of page furniture, in the languages of the corpus.
_BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|accept (?:all )?cookies"
    r"|enable javascript|click here|sign up|log ?in\b|subscribe to|share on|skip to content"
    r"|alle rechte vorbehalten|datenschutzerklärung|tous droits réservés|mentions légales"
    r"|todos los derechos reservados|política de privacidad",
    re.IGNORECASE,
)
_SYMBOL_BYTES = np.isin(np.arange(256), list(_SYMBOLS.encode()))
TEXTS_AT_ONCE = 256
#: Words of a line up to which a boilerplate phrase condemns it.
BOILERPLATE_WORDS = 25


def failed_rule(line: str, n_words: int) -> str | None:
    """The first rule that a line of so many words breaks, if any."""
    if n_words >= 3:
        if 5 * sum(line.count(f" {s} ") for s in _SEPARATORS) > n_words:
            return "navigation"
        if 2 * sum(map(line.count, _SYMBOLS)) > n_words:
            return "symbols"
        if line == line.upper() and line != line.lower():
            return "shouting"
    if n_words <= BOILERPLATE_WORDS and _BOILERPLATE.search(line):
        return "boilerplate"
    if not _SENTENCE_END.search(line):
        return "punctuation"
    return None


def repeated_words(text: bytes, length: int = 5) -> int:
    """Words inside a window of so many words that the text has at least twice."""
    windows = sequence_hashes(word_hashes(text), length)
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    if len(count) == len(windows):
        return 0
    inside = np.zeros(len(windows) + length - 1, bool)
    repeated = count[which] > 1
    for k in range(length):
        inside[k : k + len(windows)] |= repeated
    return int(inside.sum())


def examine(text: str, max_lost_percent: int) -> dict:
    """Counts of a text, the text without its failed lines, and the verdict."""
    seen: set[str] = set()
    good, words, chars, lost, again = [], 0, 0, 0, 0
    for line in text.split("\n"):
        found = _WORD.findall(line)
        words += len(found)
        chars += sum(map(len, found))
        if not found:
            good.append(line)
            continue
        again += line in seen
        seen.add(line)
        if failed_rule(line, len(found)):
            lost += len(found)
        else:
            good.append(line)
    data = text.encode()
    repeated = repeated_words(data)
    failed = words < 10 or 100 * repeated > 20 * words
    return {
        "n_words": words,
        "word_chars": chars,
        "n_symbols": int(_SYMBOL_BYTES[np.frombuffer(data, np.uint8)].sum()),
        "n_dup_lines": again,
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": not failed and 100 * lost <= max_lost_percent * words,
        "n_lost_words": lost,
        "clean_text": "\n".join(good),
    }


_COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, n_lost_words long"
)


def judge_lines(
    docs: DataFrame, text_col: str = "text", max_lost_percent: int = 40, with_text: bool = True
) -> DataFrame:
    """Every document with the struct column quality: counts, verdict, clean text.

    A document fails at once with under 10 words, or if more than a fifth of its
    words lie in five-word windows that it repeats. It is rejected too if its
    failed lines hold more than max_lost_percent of its words. n_lost_words are
    those of failed lines, clean_text the rest. A NULL text counts as empty and is
    rejected; its clean text is empty. Repeated rows get equal results, an empty
    table gives an empty one. The column gets underscores if docs has its name.
    """
    bound_batches(docs.sparkSession)
    fields = _COUNTS + (", clean_text string" if with_text else "")
    types = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    result = pa.struct([(name, types[kind]) for name, kind in map(str.split, fields.split(","))])

    @F.arrow_udf(fields)
    def judged(texts: pa.Array) -> pa.Array:
        # Few texts at a time: a worker then holds little beside the batch itself.
        parts = [
            pa.array([examine(t or "", max_lost_percent) for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()], result)
            for at in range(0, len(texts), TEXTS_AT_ONCE)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], result)

    # Otherwise a filter on the verdict makes Spark judge every text twice.
    return docs.withColumn(free_name(docs, "quality"), judged.asNondeterministic()(F.col(text_col)))


def clean_lines(docs: DataFrame, text_col: str = "text", max_lost_percent: int = 40) -> DataFrame:
    """The documents that pass, their texts without the failed lines; same columns."""
    judged = judge_lines(docs, text_col, max_lost_percent)
    quality = judged.columns[-1]
    return judged.where(F.col(quality)["kept"]).select(
        *[(F.col(quality)["clean_text"] if c == text_col else F.col(c)).alias(c) for c in docs.columns]
    )
