"""Languages of mixed texts by expectation maximisation over letter sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.llm.text import BLANKS, slices, words

# A word is a run of ASCII letters and non-ASCII bytes.
LETTERS_END = BLANKS.copy()
LETTERS_END[[c for c in range(128) if not chr(c).isalpha()]] = True
CODES = 1 << 16
SMOOTHING = 0.5
ROUNDS = 8
# Mean log-likelihood of a letter sequence if all were equally likely.
CHANCE = -np.log(CODES)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of every letter sequence (row) in every language (column)."""

    names: list[str]
    table: np.ndarray


def letter_codes(data: np.ndarray) -> np.ndarray:
    """A 16-bit code for every byte together with its two neighbours in the word."""
    padded = np.zeros(len(data) + 2, np.uint32)
    padded[1:-1] = np.where(LETTERS_END[data], 0, data)
    code = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77)
            + padded[2:] * np.uint32(0xC2B2AE3D))
    return code >> np.uint32(16)


def train_languages(docs: DataFrame) -> LanguageModel:
    """Count the letter sequences of all texts with a known language.

    ``docs`` needs ``text`` and ``lang``; rows with a null ``lang`` teach
    nothing. The model has 65,536 numbers per language, whatever the input.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, data, offsets in slices(batch.column("text")):
                codes = letter_codes(data)
                inside = ~LETTERS_END[data]
                for k, name in enumerate(names[first:first + len(offsets) - 1]):
                    own = slice(offsets[k], offsets[k + 1])
                    total = found.setdefault(name, np.zeros(CODES, np.int64))
                    total += np.bincount(codes[own][inside[own]], minlength=CODES)
        for name, total in found.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()),
                 pa.array(total[used])], ["lang", "code", "n"])

    rows = (docs.where("lang IS NOT NULL").select("text", "lang")
            .mapInArrow(counts, "lang string, code int, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    table = np.full((CODES, len(names)), SMOOTHING)
    for k, name in enumerate(names):
        own = rows[rows["lang"] == name]
        table[own["code"], k] += own["n"]
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def mixture(likelihood: np.ndarray, first: np.ndarray,
            allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of every text, and its log-likelihood under them.

    ``likelihood`` has a row per word; ``first`` is the first word of every
    text, each of which has some. Only ``allowed`` languages get a share.
    """
    count = np.diff(np.append(first, len(likelihood)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        part = likelihood * np.repeat(share, count, axis=0)
        total = part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part / total, first, axis=0) / count[:, None]
    return share, np.add.reduceat(np.log(total[:, 0]), first)


def language_sets(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of the languages that a penalised likelihood selects for every text.

    Languages enter in the order of their share among all; each one more must
    raise the log-likelihood by more than half the logarithm of the word count.
    """
    count = np.diff(np.append(first, len(likelihood)))
    everything = np.ones((len(first), likelihood.shape[1]), np.float32)
    share, _ = mixture(likelihood, first, everything)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best, best_value = np.zeros_like(share), np.full(len(first), -np.inf)
    for k in range(1, likelihood.shape[1] + 1):
        share, value = mixture(likelihood, first, (rank < k).astype(np.float32) + 1e-30)
        value = value - 0.5 * k * np.log(count + 1)
        better = value > best_value
        if not better.any():
            break
        best[better], best_value[better] = share[better], value[better]
    return best


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Find the languages of every whole text.

    Keeps the columns of ``docs`` and adds or replaces ``lang_pred``, the
    language with the largest share of the words, ``score``, that share, and
    ``fit``, how much likelier than by chance its letter sequences are in the
    best language of each word (mean log ratio; 0 or less: like none of the
    languages). A null text, a text without a letter, and every text under an
    empty model get ``und`` and 0. Repeated rows get equal results, and of
    languages with equal shares the first by name is taken.
    """
    docs = docs.drop("lang_pred", "score", "fit")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value.names, shared.value.table
        for batch in batches:
            found = np.full(len(batch), -1)
            score, gain = np.zeros(len(batch)), np.zeros(len(batch))
            for row, data, offsets in slices(batch.column("text")) if names else ():
                starts, stops, first = words(data, offsets, LETTERS_END)
                texts = np.flatnonzero(np.diff(first))
                if not len(texts):
                    continue
                inside = ~LETTERS_END[data]
                at = np.cumsum(inside) - 1
                fit = np.add.reduceat(table[letter_codes(data)[inside]], at[starts], axis=0)
                best = fit.max(axis=1, keepdims=True)
                letters = np.add.reduceat(stops - starts, first[texts])
                gain[row + texts] = np.add.reduceat(best[:, 0], first[texts]) / letters - CHANCE
                fit = np.exp(fit - best) + np.float32(1e-12)
                share = language_sets(fit, first[texts])
                found[row + texts] = share.argmax(axis=1)
                score[row + texts] = share.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([names[k] if k >= 0 else None for k in found],
                                          pa.string()), pa.array(np.clip(score, 0, 1)),
                 pa.array(gain)], [*batch.schema.names, "lang_pred", "score", "fit"])

    schema = StructType([*docs.schema, *StructType.fromDDL(
        "lang_pred string, score double, fit double")])
    found = docs.mapInArrow(identify, schema)
    known = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)) & F.col("lang_pred").isNotNull()
    return (found.withColumn("score", F.when(known, F.col("score")).otherwise(0.0))
            .withColumn("fit", F.when(known, F.col("fit")).otherwise(0.0))
            .withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(UNKNOWN)))
