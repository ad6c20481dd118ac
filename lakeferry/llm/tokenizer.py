"""Byte-level BPE token ids from a tokenizer file, read once per worker."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# How the vocabulary's texts are cut before merging: contractions, words, numbers, marks, spaces.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def load(path: str) -> tiktoken.Encoding:
    """The encoding in a ``tokenizers`` JSON file. Its ids are those of that library."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    alphabet = byte_alphabet()
    special = {token["content"]: token["id"] for token in found["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): rank
             for token, rank in found["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text; special tokens written out in it become their own ids."""
    if any(token in text for token in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)
