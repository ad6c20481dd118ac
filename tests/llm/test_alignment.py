"""Aligned tokens against a plain comparison of byte ranges, token by token."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakeferry.llm import token_alignment

# Texts made up for the test: marks, several scripts, control bytes, special tokens written out, and copies.
TEXTS = ["The quick brown fox.", "The quick brown fox.", "", None, " ", "a", "你好，世界 und Grüße", "x▁y", "<|endoftext|> <s> </s>",
         "tabs\tand\nlines  twice", "😀😀 emoji", "\x00\x01", "supercalifragilistic " * 40]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def byte_ranges(pieces):
    end = 0
    for token, piece in pieces:
        end += len(piece)
        yield token, end - len(piece), end


def plain(text, a, b):
    """Tokens, links and groups of a text, from nested loops over byte ranges."""
    alphabet = {chr(c): b for c, b in zip(
        [*range(33, 127), *range(161, 173), *range(174, 256), *range(256, 324)],
        [*range(33, 127), *range(161, 173), *range(174, 256), *range(33), *range(127, 161), 173], strict=True)}
    ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
    left = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in (b.encode(text) if text else [])]
    whole = f" {text}".encode()
    if not text or b"".join(p for _, p in left) != whole or b"".join(p for _, p in right) != whole:
        return [], [], [], ""
    left, right = list(byte_ranges(left)), list(byte_ranges(right))
    links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
    ends = sorted({e for *_, e in left} & {e for *_, e in right})
    groups = [",".join(str(i) for i, s, e in left if low <= s < high) + "|" + ",".join(str(j) for j, s, e in right if low <= s < high)
              for low, high in zip([0, *ends], ends, strict=False)]
    return left, right, links, ";".join(groups)


def test_alignment_matches_byte_ranges(spark, files):
    docs = spark.createDataFrame([(i, text, "other") for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    expected = [plain(text, a, b) for text in TEXTS]
    counts = Counter(link for *_, links, _ in expected for link in links)
    best = Counter()
    for (_, j), count in counts.items():
        best[j] = max(best[j], count)
    found = token_alignment.with_link_counts(token_alignment.align(docs, *files), files[1]).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        left, right, links, groups = expected[row["doc_id"]]
        assert row["groups"] == groups
        assert (row["n_a"], row["n_b"], row["n_links"]) == (len(left), len(right), len(links))
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == best[link[1]] for link in links)


def test_odd_tables(spark, files, odd, empty):
    rows = token_alignment.with_link_counts(token_alignment.align(odd, *files), files[1]).collect()
    assert len(rows) == odd.count() and sum(row["n_a"] == 0 for row in rows) == 2
    twice = [row.asDict() for row in rows if row["doc_id"] == 5]
    assert twice[0] == twice[1]
    assert token_alignment.with_link_counts(token_alignment.align(empty, *files), files[1]).count() == 0


def test_gallop_finds_places_from_any_guess():
    random = np.random.default_rng(0)
    row = np.unique(random.integers(0, 5000, 700))
    values = random.integers(0, row[-1] + 1, 400)
    guess = random.integers(0, len(row), 400)
    assert (token_alignment.gallop(values, row, guess) == np.searchsorted(row, values)).all()
