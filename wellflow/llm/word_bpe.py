"""Token ids of whole texts by a word-level BPE vocabulary file of the ``tokenizers`` library.

Such a vocabulary drops white space and never joins words, so the ids of a
text are those of its words in turn. Natural text repeats its words, and a
task encodes each distinct one once.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Distinct words that a task remembers before it starts afresh.
CACHED_WORDS = 300_000
#: White space among the Latin letters (U+0000 to U+00FF).
SPACES = "\t\n\v\f\r \x85\xa0"


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _latin_pattern(pattern: str) -> re.Pattern:
    """The vocabulary's split pattern with its Unicode classes spelt out for Latin letters."""
    latin = list(map(chr, range(256)))
    for name, chars in ((r"\p{L}", [c for c in latin if unicodedata.category(c)[0] == "L"]),
                        (r"\p{N}", [c for c in latin if unicodedata.category(c)[0] == "N"]), (r"\s", SPACES)):
        pattern = pattern.replace(name, "".join(chars))
    return re.compile(pattern)


class WordEncoder(dict):
    """Maps a lower-case word to its ids as little-endian 32-bit bytes.

    Texts of Latin letters are split by the vocabulary's own pattern and their
    words go straight to its BPE model. In other texts that holds for each
    white-space delimited part by itself, and the library's full pipeline
    encodes the parts with other letters. Texts that hold the name of a
    special token go through the pipeline whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        split = next(p for p in described["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = _latin_pattern(split["pattern"]["Regex"]).findall
        self.special = [t["content"] for t in described["added_tokens"]]
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        spelt = word if word.isascii() and word.isprintable() else "".join(map(self.letters.__getitem__, word.encode()))
        tokens = self.tokenizer.model.tokenize(spelt)
        self[word] = ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def _pipeline(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _latin(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text.lower())))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit bytes; none for a null or blank text."""
        text = text or ""
        if any(s in text for s in self.special):
            return self._pipeline(text)
        if _is_latin(text):
            return self._latin(text)
        parts = unicodedata.normalize("NFC", text).encode().split()
        return b"".join(self._latin(p) if _is_latin(p) else self._pipeline(p) for p in map(bytes.decode, parts))


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each process, so that a worker's next task finds the words of its last."""
    return WordEncoder(path)
