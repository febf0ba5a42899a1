"""Token ids of texts for a word-level BPE tokenizer, several times faster than encoding
whole texts.

The tokenizer never joins characters across white space, so a text's ids are those of
its words. Words repeat, so each worker keeps the ids of words it has seen. A new word
of Latin letters goes straight to a byte-pair merger made from the tokenizer's own
vocabulary; any other new word is encoded by the tokenizer itself.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import tiktoken
import tokenizers

# Latin letters for which lower case and normal form are the same character by character.
_LETTERS = re.compile("[a-zß-öø-ÿ]+")
_WORD_END = "</w>"
# Words kept per worker before the memory is emptied.
KEPT_WORDS = 500_000


def _last_bytes() -> bytes:
    """For the last byte of a word: one that no lower-case Latin word contains."""
    table = bytearray(range(256))
    for i, b in enumerate([*range(97, 123), *range(128, 192)]):
        table[b] = i
    return bytes(table)


_LAST = _last_bytes()


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters stand for themselves, the other bytes follow from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    def __init__(self, path: str):
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        alphabet, ranks = _byte_alphabet(), {}
        for token, i in vocab.items():
            ends = token.endswith(_WORD_END) and token != _WORD_END
            raw = bytes(alphabet[c] for c in (token[:-len(_WORD_END)] if ends else token) if c in alphabet)
            if re.fullmatch(rb"[a-z\x80-\xff]*[a-z\x80-\xbf]" if ends else rb"[a-z\x80-\xff]+", raw):
                ranks[raw[:-1] + _LAST[raw[-1]:raw[-1] + 1] if ends else raw] = i
        for b in range(256):
            ranks.setdefault(bytes([b]), len(vocab) + b)
        self.merger = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})._core_bpe
        self.known: dict[str, bytes] = {}

    def _encode_new(self, word: str) -> bytes:
        lower = word.lower()
        if _LETTERS.fullmatch(lower) and len(lower) == len(word):
            raw = lower.encode()
            ids = self.merger.encode_single_piece(raw[:-1] + _LAST[raw[-1]:raw[-1] + 1])
        elif len(word) > 1 and word[-1] in ".," and unicodedata.normalize("NFC", lower[:-1]).isalpha():
            # a normal form that ends in a combining mark would join the sign
            return self._of(word[:-1]) + self._of(word[-1])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, np.uint32).tobytes()

    def _of(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            ids = self.known[word] = self._encode_new(word)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            return b"".join(map(self._of, words))


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker and file."""
    return WordEncoder(path)
