"""Encoding texts with a public tokenizer, each distinct word once."""

from __future__ import annotations

import os
import re
from functools import cache
from unicodedata import is_normalized

import numpy as np

#: Some 80 MB per Python worker.
MOST_WORDS = 400_000
SEPARATOR = "\x01"
#: Punctuation that closes a word becomes a word of its own.
CLOSING = re.compile(rb"(?<=[a-z])([.,])(?=\s)")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, and one memory of words, per Python worker."""
    return WordTokenizer(path)


class WordTokenizer:
    """Gives the ids the vocabulary at ``path`` gives, as little-endian 32-bit numbers.

    For vocabularies that fold case and whose tokens span neither white space
    nor a change from letters to punctuation. A text's ids are then those of its
    words in a row, so up to ``MOST_WORDS`` words are remembered and only new
    ones are encoded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        (self.separator,) = self.whole.encode(SEPARATOR, add_special_tokens=False).ids
        # Lower-case letters alone need no normalising and no splitting, which halves their cost.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        raw = text.encode()
        # Special tokens, the separator, and accents that combine with a capital need the text as it is.
        if b"<|" in raw or b"\x01" in raw or b"\xcc" in raw or b"\xcd" in raw:
            return _ids(self.whole, text).tobytes()
        words = CLOSING.sub(rb" \1", raw.lower()).split()
        found = list(map(self.known.get, words))
        if None in found:
            new = self._learn({w for w, ids in zip(words, found, strict=True) if ids is None})
            found = [new[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
            if len(self.known) < MOST_WORDS:
                self.known.update(new)
        return b"".join(found)

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        texts = [w.decode() for w in words]
        plain = [t for t in texts if t.isalpha() and t.islower() and is_normalized("NFC", t)]
        new: dict[bytes, bytes] = {}
        for tokenizer, group in ((self.letters, plain), (self.whole, list(set(texts).difference(plain)))):
            if group:
                ids = _ids(tokenizer, f" {SEPARATOR} ".join(group))
                raw, start = ids.tobytes(), 0
                for word, end in zip(group, [*np.flatnonzero(ids == self.separator).tolist(), len(ids)], strict=True):
                    new[word.encode()] = raw[4 * start : 4 * end]
                    start = end + 1
        return new


def _ids(tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
