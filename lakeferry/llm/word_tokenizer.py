"""Token ids of a vocabulary with word ends, read once per worker.

Such a vocabulary lower-cases texts, drops white space and marks the last token of a word. The marks are written as
a space behind every word, so that a byte-level encoder can merge them like any other byte; it gives the ids that
``tokenizers`` gives for the same file, several times as fast.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken

from lakeferry.llm.tokenizer import byte_alphabet

WORD_END = "</w>"
SPACE, LETTER, NUMBER, MARK = range(4)
APOSTROPHE = ord("'")
CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]  # are words of their own behind an apostrophe


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """What each code point is: white space, letter, number or mark."""
    found = np.full(0x110000, MARK, np.uint8)
    for code in range(len(found)):
        char = chr(code)
        major = unicodedata.category(char)[0]
        if char.isspace() and not 0x1C <= code <= 0x1F:
            found[code] = SPACE
        elif major in "LN":
            found[code] = LETTER if major == "L" else NUMBER
    return found


def spaced(text: str) -> str:
    """The text in lower case, with one space or more behind every word, number and run of marks."""
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = kinds()[codes]
    cut = np.ones(len(codes), bool)  # whether a word ends behind each character
    cut[:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    if "'" in text:
        for place in np.flatnonzero((codes == APOSTROPHE) & np.append(True, kind[:-1] != MARK)).tolist():
            for letters in CONTRACTIONS:
                if text.startswith(letters, place + 1):
                    cut[place: place + len(letters)] = False
                    cut[place + len(letters)] = True
                    break
    places = np.arange(len(codes)) + np.cumsum(cut) - cut
    out = np.full(len(codes) + np.count_nonzero(cut), 32, np.uint32)
    out[places] = np.where(kind == SPACE, 32, codes)
    return out.tobytes().decode("utf-32-le", "surrogatepass")


class WordEncoder:
    """Encodes texts by a ``tokenizers`` JSON file whose vocabulary has word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        alphabet = byte_alphabet()
        self.special = {token["content"]: token["id"] for token in found["added_tokens"]}
        self.ranks = {}
        for token, rank in found["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(WORD_END)
                self.ranks[bytes(alphabet[c] for c in word) + b" " * (word != token)] = rank
        self.encoding = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=self.ranks, special_tokens={})
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; special tokens written out in it become their own ids."""
        if not any(token in text for token in self.special):
            return self.encoding.encode_ordinary(spaced(text))
        parts = (part for part in self.specials.split(text) if part)
        return [i for part in parts for i in ([self.special[part]] if part in self.special else self.encode(part))]

    def sentence_ends(self) -> np.ndarray:
        """For every id, whether it ends a sentence: marks with a full stop, question or exclamation mark."""
        found = np.zeros(max([*self.ranks.values(), *self.special.values()]) + 1, bool)
        for token, rank in self.ranks.items():
            text = token.decode("utf-8", "ignore")
            found[rank] = text.endswith(" ") and not any(c.isalnum() for c in text) and any(c in ".!?。！？" for c in text)
        return found


@lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    return WordEncoder(path)
