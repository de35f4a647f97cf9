"""Prepare a text corpus: identify languages, drop toxic texts and near copies, mix, and pack."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.language import UNKNOWN, identify_languages, train_languages
from tiffin.llm.mixing import mix_sources, n_words
from tiffin.llm.near_text import near_duplicates
from tiffin.llm.packing import pack_documents
from tiffin.llm.tokens import tokenizer_definition
from tiffin.llm.toxicity import score_toxicity, train_toxicity
from tiffin.session import checkpoint_dir


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and all others out of its way in the column ``rest``."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*rest).alias("rest"))


def _restored(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The rows that an operator left, with the columns of ``docs`` as they were."""
    return found.select(*[F.col(c) if c in used else F.col("rest")[c].alias(c)
                          for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the corpus' languages, such as those without letters.

    The languages are learned from the documents that name one. A text is dropped
    when its letter sequences are no likelier in any of them than by chance. Null
    and empty texts go too; repeated rows are treated alike, and all columns stay.
    """
    found = identify_languages(_apart(docs, "text"), train_languages(docs))
    return _restored(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("fit") > 0)), docs, "text")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic; null and empty texts are not, and all columns stay."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    found = score_toxicity(_apart(docs, "doc_id", "text"), model)
    return _restored(found.where("score < 0.5"), docs, "doc_id", "text")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows without an id all stay. Of rows that share an id, the smallest by its
    other columns stays, so that reruns agree.
    """
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select(
        "doc_id")
    once = docs.join(dropped.union(repeated), "doc_id", "left_anti")
    several = _apart(docs, "doc_id").join(repeated, "doc_id", "left_semi").join(
        dropped, "doc_id", "left_anti").groupBy("doc_id").agg(F.min("rest").alias("rest"))
    return once.select(*docs.columns).union(_restored(several, docs, "doc_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights.

    A null source is a source like any other; texts without words weigh nothing.
    All columns stay.
    """
    sized = _apart(docs, "doc_id", "source", "text").withColumn("size", n_words())
    copies = mix_sources(sized).where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return _restored(copies, docs, "doc_id", "source", "text")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents, null and empty ones too, and pack them into sequences of 1024."""
    return pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
