"""Runs of repeated words against a search over all stretches."""

import re

import numpy as np
import pytest

from tests.llm.rows import LONG, odd_documents
from tiffin.llm import periodic
from tiffin.llm.periodic import find_runs, occurrences, periodic_runs, transform, transform_back


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period, the smallest period of equal stretches."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        a = 0
        while a + q < len(words):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            if b + q - a >= max(6, 4 * q):
                found.setdefault((a, b + q), q)
            a = b + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def plain_collapse(text: str | None) -> tuple[list, str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    dropped = {k for a, n, q in runs for k in range(a + q, a + n)}
    return runs, " ".join(x for k, x in enumerate(words) if k not in dropped)


def test_transform_gives_exact_products():
    draw = np.random.default_rng(1)
    x, y = draw.integers(0, 256, (2, 3, 64)).astype(np.uint64)
    product = transform_back(transform(x) * transform(y) % periodic.PRIME)
    direct = [[sum(int(a[i]) * int(b[(k - i) % 64]) for i in range(64)) for k in range(64)]
              for a, b in zip(x, y, strict=True)]
    assert product.tolist() == direct


@pytest.mark.parametrize("size", [1, 2, 8])
def test_blocks_are_found_where_they_occur_again(size):
    codes = np.random.default_rng(size).integers(0, 2, 200).astype(np.uint64)
    starts = np.arange(0, 200 - 3 * size, size)
    found = {tuple(x) for x in occurrences(codes, starts, size).tolist()}
    assert found == {(a, d) for a in starts.tolist() for d in range(size, 2 * size)
                     if (codes[a:a + size] == codes[a + d:a + d + size]).all()}


def test_runs_match_plain_search():
    draw = np.random.default_rng(2)
    for k in range(400):
        words = draw.integers(0, 2 + k % 3, 10 + k % 90)
        if k % 2:
            a, q = draw.integers(0, 9, 2)
            words[a:] = np.resize(words[a:a + q + 1], len(words) - a)
        assert find_runs(words, len(words)) == plain_runs(words.tolist())


def test_one_word_repeated_very_often():
    assert find_runs(np.zeros(300_000, np.int64), 300_000) == [(0, 300_000, 1)]


def test_texts_match_plain_search(spark):
    # Made up: one period long enough for the larger blocks, runs at both ends, and a text
    # that goes on where the one before it ended.
    long = " ".join(LONG.split()[:700] * 5)
    texts = [long, "ha ha ha ha ha ha", "ha ha ha\x0bha ha ha ha!", "ha ha ha ha ha",
             "x " + "a b c " * 5 + "a b " + "d " * 9, "           "]
    docs = odd_documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(100 + k, x) for k, x in enumerate(texts)],
                              "doc_id long, text string"))
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed)
                    for r in periodic_runs(docs.coalesce(1)).collect()), key=repr)
    rows = [r for r in docs.collect() if r.doc_id != 7]
    assert [x for x in found if x[0] != 7] == sorted(
        ((r.doc_id, *plain_collapse(r.text)) for r in rows), key=repr)
    assert [x[1:] for x in found if x[0] == 7] == [([], LONG)]
    assert periodic_runs(docs.limit(0)).count() == 0
