"""Cached token ids equal the tokenizer's own on every kind of character."""

import os
import random

from tokenizers import Tokenizer

from headway.llm.tokens import CachedTokenizer, cached_tokenizer


def test_ids_equal_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, cached = Tokenizer.from_file(path), CachedTokenizer(path)
    latin = [f"{a}{chr(code)}{b}" for code in range(256) for a, b in (("", ""), ("a", "b"), ("1", "."), (".", "'s"))]
    draw = random.Random(3)
    mixed = ["".join(draw.choices("ab'sStT l.,-é中😀\n\t\x1c\x85\xa0²µß0İΣς́", k=draw.randint(0, 80))) for _ in range(2000)]
    for text in [*latin, *mixed, "x" * 100_000, "we'll " * 1000, "a<|endoftext|>b <|ENDOFTEXT|> c"]:
        assert cached.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_tasks_of_a_process_share_the_words_they_have_seen():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    first = cached_tokenizer(path)
    first.ids("a word seen before")
    assert cached_tokenizer(path) is first
    assert "seen" in cached_tokenizer(path)._known
