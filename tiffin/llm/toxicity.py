"""Toxic passages as maximal-scoring runs of words, with extreme-value significance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.llm.components import staged
from tiffin.llm.text import PUNCTUATION, slices, word_hashes, words

LABELLED_TEXTS = 50_000
LEXICON_WORDS = 1 << 16
PRIOR_SHARE = 0.01
LEAST_SCORE = 1.0
# Every ordinary word between two toxic ones costs a passage this much.
GAP = 0.05
# Long texts may scatter toxic words; their runs are also sought with this cost. A word then
# weighs less by the logarithm of GAP / SPARSE_GAP, as such runs expect fewer toxic words.
SPARSE_GAP = 0.005
# A repeated word adds at most this much for every word since it last occurred.
# Even on end, n occurrences of a word add the logarithm of n.
REPEAT = 0.2
# At most one in so many clean texts may show enough evidence for a score of 0.5.
SIGNIFICANCE = 20.0
ADDED = "passages array<struct<first_word: int, n_words: int, score: double>>, score double"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of words that are likelier in toxic text, and their log-odds."""

    words: np.ndarray
    scores: np.ndarray


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Log-odds of words between toxic and clean texts, shrunk by a Dirichlet prior.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``
    (0, 1 or null). Learns from at most 50,000 labelled documents, chosen by a
    hash of their id; equal texts count once, and so does a word within a text.
    The prior holds all these texts with a weight of one per cent. A
    word's score is the log-odds less one standard deviation, so rare words
    need clear evidence. At most the 65,536 highest scores above 1 are kept.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").alias("_toxic")).orderBy(F.xxhash64("doc_id"))
              .limit(LABELLED_TEXTS))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy("text").agg(F.max("_toxic").alias("toxic")))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("toxic").to_numpy(zero_copy_only=False)
            for row, data, offsets in slices(batch.column("text")):
                starts, stops, first = words(data, offsets, PUNCTUATION)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                hashes = word_hashes(data, starts, stops)
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), bool)  # the first of equal words of a text
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                word, at, total = np.unique(hashes[new], return_inverse=True,
                                            return_counts=True)
                bad = np.bincount(at[label[row + text[new]] == 1], minlength=len(word))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(bad), pa.array(total - bad)],
                    ["word", "toxic", "clean"])

    seen = staged(texts.mapInArrow(counts, "word long, toxic long, clean long").groupBy("word")
                  .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "words")
    totals = seen.agg(F.sum("toxic"), F.sum("clean")).first()
    n_toxic, n_clean = (float(x or 0) for x in totals)
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    all_prior = PRIOR_SHARE * (n_toxic + n_clean)

    def odds(n: str, total: float) -> F.Column:
        return F.log((F.col(n) + prior) / (F.lit(total + all_prior + 1) - F.col(n) - prior))

    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    kept = (seen.where("toxic > 0")
            .select("word", (odds("toxic", n_toxic) - odds("clean", n_clean) - spread)
                    .alias("score"))
            .where(F.col("score") > LEAST_SCORE).orderBy(F.desc("score"), "word")
            .limit(LEXICON_WORDS).toPandas())
    found = kept["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(found)
    return ToxicityModel(found[order], kept["score"].to_numpy(float)[order])


def maximal_segments(places: list[int], scores: list[float],
                     gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of a word sequence, in linear time.

    ``places`` and ``scores`` list the words with a positive score; every word
    between them counts ``-gap``. Each run found cannot be extended or cut
    without lowering its score. Returns (first word, last word, score).
    """
    runs: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum up to its end
    total, previous = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total -= gap * (place - previous - 1)
        first, before, after = place, total, total + score
        kept: list[tuple[int, int, float, float]] = []
        while runs:
            if runs[-1][2] >= before:
                kept.append(runs.pop())
            elif runs[-1][3] >= after:
                break
            else:
                first, _, before, _ = runs.pop()
                kept.clear()
        runs += [*reversed(kept), (first, place, before, after)]
        total, previous = after, place
    return [(first, last, after - before) for first, last, before, after in runs]


def _words_since_last(word: np.ndarray, place: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words between each occurrence and the one before of the same word in its text, or infinity.

    ``place`` ascends over all texts; ``first`` holds the first place of every text.
    """
    text = np.searchsorted(first, place, side="right")
    order = np.argsort(word, kind="stable")
    again = np.zeros(len(word), bool)
    again[1:] = (np.diff(word[order]) == 0) & (np.diff(text[order]) == 0)
    since = np.full(len(word), np.inf)
    since[order[again]] = place[order[again]] - place[order[np.flatnonzero(again) - 1]] - 1
    return since


def _occurrence(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The number of each occurrence of a word within its text, from 1; both in text order."""
    order = np.lexsort((word, text))
    new = np.ones(len(word), bool)
    new[1:] = (np.diff(word[order]) != 0) | (np.diff(text[order]) != 0)
    starts = np.flatnonzero(new)
    number = np.empty(len(word), int)
    number[order] = np.arange(len(word)) - starts[np.cumsum(new) - 1] + 1
    return number


def significant_runs(places: np.ndarray, scores: np.ndarray, n_words: int) -> list[dict]:
    """The runs of toxic words that chance does not explain, dense or scattered ones."""
    chance = math.log(n_words)
    best: list[dict] = []
    for gap in (GAP, SPARSE_GAP):
        weights = scores - math.log(GAP / gap)
        used = weights > 0
        runs = [{"first_word": a, "n_words": b - a + 1, "score": s - chance}
                for a, b, s in maximal_segments(places[used].tolist(), weights[used].tolist(), gap)
                if s > chance]
        best = max(best, runs, key=lambda found: sum(x["score"] for x in found))
    return best


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Find the toxic passages of every whole text and score the text.

    Keeps the columns of ``docs`` and adds or replaces ``passages`` (first
    word, number of words and score of each significant one) and ``score``.
    Scores of words are log-likelihood ratios, so by extreme-value theory a
    clean text of N words has N * exp(-S) runs of score S or more by chance.
    This holds for independent words, so a word repeated soon adds
    little. Runs are sought twice, for dense and for scattered toxic words, and
    the stronger evidence counts. A run is significant where that is below 1; the logarithms of these
    expectations add up to the evidence, and ``score`` is 0.5 where clean
    texts reach it once in twenty at most. Null and empty texts score below 0.05.
    """
    docs = docs.drop("passages", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for row, data, offsets in slices(batch.column("text")) if len(lexicon.words) else ():
                starts, stops, first = words(data, offsets, PUNCTUATION)
                hashes = word_hashes(data, starts, stops)
                at = np.minimum(np.searchsorted(lexicon.words, hashes), len(lexicon.words) - 1)
                hits = np.flatnonzero(lexicon.words[at] == hashes)
                number = _occurrence(at[hits], np.searchsorted(first, hits, side="right"))
                again = np.log(number / np.maximum(number - 1, 1))
                score = np.minimum(lexicon.scores[at[hits]], np.maximum(
                    again, REPEAT * _words_since_last(at[hits], hits, first)))
                hits, score = hits[score > 0], score[score > 0]
                bounds = np.searchsorted(hits, first)
                for k in np.flatnonzero(np.diff(bounds)):
                    own = slice(bounds[k], bounds[k + 1])
                    found[row + k] = significant_runs(hits[own] - first[k], score[own],
                                                      int(first[k + 1] - first[k]))
            evidence = np.array([sum(x["score"] for x in own) for own in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.struct([
                    ("first_word", pa.int32()), ("n_words", pa.int32()),
                    ("score", pa.float64())]))),
                 pa.array(1 / (1 + SIGNIFICANCE * np.exp(-evidence)))],
                [*batch.schema.names, "passages", "score"])

    schema = StructType([*docs.schema, *StructType.fromDDL(ADDED)])
    return docs.mapInArrow(passages, schema)
