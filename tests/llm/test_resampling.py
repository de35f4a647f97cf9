"""Resampling towards target texts, against a plain computation of every word sequence."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tests.llm.rows import LONG, odd_documents
from tiffin.llm.resampling import resample, run_crcs, shifted

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[int]:
    """Checksum of every run of one to three words."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return [crc32(" ".join(words[k:k + n]).encode()) for n in (1, 2, 3)
            for k in range(len(words) - n + 1)]


def test_run_checksums_equal_direct_ones():
    texts = ["", "One", "ÉTÉ d'été — 2x  the\x00cat", "a" * 5000 + " b " + "c" * 70_000, "the cat",
             LONG[:5000]]
    counts, runs = run_crcs([x.encode() for x in texts])
    found = [[] for _ in texts]
    for owner, crcs in runs:
        for k, crc in zip(owner.tolist(), crcs.tolist(), strict=True):
            found[k].append(crc)
    assert found == [features(x) for x in texts]
    assert counts.tolist()[:3] == [0, 1, 7]


def test_shift_matches_appended_bytes():
    for n in (0, 1, 63, 64, 65, 4096, 70_001):
        tail = bytes(k % 251 for k in range(n))
        crc = shifted(np.array([crc32(b"head")], np.uint32), np.array([n]))[0] ^ crc32(tail)
        assert crc == crc32(b"head" + tail)


def test_draw_matches_plain_computation(spark):
    docs = odd_documents(spark)
    target = spark.createDataFrame([("word1 word4 word9 other",), (None,), ("two words",)],
                                   "text string")
    rows = docs.collect()
    corpus = Counter(x % 10_000 for r in rows for x in features(r.text))
    wanted = Counter(x % 10_000 for r in target.collect() for x in features(r.text))
    s, t = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000)
                                          / ((corpus[b] + 1) * (t + 10_000)))) for b in corpus}
    expected = []
    for r in rows:
        found = features(r.text)
        name = "" if r.doc_id is None else r.doc_id
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[x % 10_000] for x in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        words = (len(found) + 3) // 3 if len(found) > 2 else len(found)
        expected.append((r.doc_id, len(found), weight, score, words >= 20))
    long = sorted((x for x in expected if x[4]), key=lambda x: (-x[3], x[0] or -1))
    places = [x[:4] for x in long[:len(long) * 50 // 100]]

    found = [tuple(r) for r in resample(docs, target, percent=50).collect()]
    assert Counter(x[:4] for x in found) == Counter(x[:4] for x in expected)
    drawn = sorted((x for x in found if x[4]), key=lambda x: x[4])
    assert [x[:4] for x in drawn] == places
    assert [x[4] for x in drawn] == list(range(1, len(places) + 1))


def test_empty_tables(spark):
    docs = odd_documents(spark)
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).count() == docs.count()
