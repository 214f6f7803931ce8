"""Token ids of many texts by a tokenizer that splits at white space."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words whose ids a worker remembers; beyond that, those of its latest texts.
CACHED_WORDS = 600_000

# Letters that normalise one by one, whatever stands beside them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_LETTERS_ONLY = re.compile(f"[{_LETTERS}]+").fullmatch
_LETTERS_THEN_PUNCTUATION = rf"^(?P<letters>[{_LETTERS}]+)(?P<rest>[!-/:-@\[-`{{-~]*)$"


class WordEncoder:
    """Ids of whole texts, put together from the remembered ids of their words.

    Natural text repeats its words, so each is looked up once for many texts, and
    only new ones are encoded. Punctuation at a word's end is looked up by itself.
    The tokenizer must only separate words by white space, and separate letters
    from punctuation; then the ids are those of encoding the text at once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype(np.uint16 if self.size <= 2**16 else np.uint32)
        split, normal = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.normalizer.normalize_str
        letters = [c for c in map(chr, range(0x100)) if _LETTERS_ONLY(c)]
        self.symbols = {ord(c): split(normal(c))[0][0] for c in letters}
        self.ignores_case = all(normal(c) == normal(c.lower()) for c in letters)
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of self.dtype."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.values.dictionary_encode()
        distinct = words.dictionary
        parts = pc.extract_regex(distinct, _LETTERS_THEN_PUNCTUATION)  # NULL for other words
        letters, rest = (pc.struct_field(parts, name) for name in ("letters", "rest"))
        if self.ignores_case:
            letters = pc.utf8_lower(letters)
        found = self._look_up(pa.concat_arrays([pc.coalesce(letters, distinct), rest.fill_null("")]))
        whole = pc.binary_join_element_wise(found[: len(distinct)], found[len(distinct) :], pa.scalar(b"", found.type))
        ids = whole.take(words.indices)
        _, starts, data = ids.buffers()
        ends = np.frombuffer(starts, np.int64)[split.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word, which are remembered from now on."""
        words = words.dictionary_encode()
        place = pc.index_in(words.dictionary, value_set=self.words).fill_null(-1).to_numpy().copy()
        known = place >= 0
        new = words.dictionary.filter(pa.array(~known))
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words, self.ids = self.words.take(pa.array(place[known])), self.ids.take(pa.array(place[known]))
            place[known] = np.arange(len(self.words))
        place[~known] = np.arange(len(self.words), len(self.words) + len(new))
        ids = pa.array(self._encode_words(new.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, ids])
        return self.ids.take(pa.array(place)).take(words.indices)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Plain letters go to the model as its symbols, all else through the whole tokenizer."""
        encode, tokenize = self.tokenizer.encode, self.tokenizer.model.tokenize
        for word, symbols in zip(words, "\n".join(words).translate(self.symbols).split("\n")):
            if _LETTERS_ONLY(word):
                ids = [token.id for token in tokenize(symbols)]
            else:
                ids = encode(word, add_special_tokens=False).ids
            yield array(self.dtype.char, ids).tobytes()
