"""Token ids of whole texts, with a cache of the words that a tokenizer sees."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache
from itertools import groupby

import numpy as np

#: Entries that a cache holds before it is emptied, and the longest string it keeps.
CACHE_ENTRIES = 150_000
CACHE_CHARS = 48

_beyond_latin = re.compile("[^\0-\xff]").search


def _latin(category: str) -> str:
    """The Latin-1 characters of a Unicode category."""
    return "".join(c for c in map(chr, range(256)) if unicodedata.category(c).startswith(category))


class CachedTokenizer:
    """Token ids by a ``tokenizers`` file that lower-cases a text and then keeps what a word pattern matches.

    Such a tokenizer gives a text the ids of its words, one after another, so
    each distinct word is tokenized once instead of once per
    occurrence.  Latin-1 strings are lower-cased and split here, by the file's
    own pattern; the normal form of other strings depends on Unicode tables,
    so they go through all steps of the tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        if {"type": "Lowercase"} not in steps["normalizer"]["normalizers"]:
            raise ValueError("the tokenizer must lower-case its texts")
        self._special = [t["content"].lower() for t in steps["added_tokens"]]
        pattern = steps["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, characters in (r"\p{L}", _latin("L")), (r"\p{N}", _latin("N")), (r"\s", "\t-\r \x85\xa0"):
            pattern = pattern.replace(name, characters)
        self._split = re.compile(pattern).findall
        to_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._symbols = {code: to_symbols(chr(code))[0][0] for code in range(256)}
        self._known: dict[str, bytes] = {}

    def _is_plain(self, text: str) -> bool:
        lower = text.lower()
        return not _beyond_latin(text) and not any(token in lower for token in self._special)

    def _learn(self, words: list[str]) -> None:
        """Tokenize lower-case Latin-1 words by the model alone, which needs no offsets or other marks."""
        for word in words:
            found = self._model.tokenize(word.translate(self._symbols))
            self._known[word] = array("I", [token.id for token in found]).tobytes()

    def ids(self, text: str) -> np.ndarray:
        known = self._known
        if len(known) > CACHE_ENTRIES:
            known.clear()
        whole: set[str] = set()  # strings for the tokenizer as it is
        if self._is_plain(text):
            words = self._split(text.lower())
        else:
            words = []
            for plain, strings in groupby(text.replace("\n", " ").split(" "), self._is_plain):
                some = self._split(" ".join(strings).lower()) if plain else list(strings)
                words += some
                whole.update(() if plain else some)
        new = [w for w in set(words) if w not in known]
        self._learn([w for w in new if w not in whole])
        other = [w for w in new if w in whole]
        for word, found in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            known[word] = np.array(found.ids, np.uint32).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32)
        for word in new:
            if len(word) > CACHE_CHARS:
                del known[word]
        return ids


@lru_cache(maxsize=1)
def cached_tokenizer(path: str) -> CachedTokenizer:
    """The process's own tokenizer: tasks that follow one another share the file once read and the words seen."""
    return CachedTokenizer(path)
