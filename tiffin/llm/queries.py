"""The corpus operators as jobs over a data folder, with their production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.block_search import nearest_by_blocks
from tiffin.llm.chat import format_conversations, read_formatted
from tiffin.llm.components import staged
from tiffin.llm.id_files import read_id_files, write_id_files
from tiffin.llm.language import identify_languages, train_languages
from tiffin.llm.mixing import mix_sources, n_words
from tiffin.llm.near_text import near_duplicates
from tiffin.llm.near_vectors import near_vectors
from tiffin.llm.nearest import highest_products
from tiffin.llm.packing import pack_documents
from tiffin.llm.periodic import periodic_runs
from tiffin.llm.resampling import resample
from tiffin.llm.tokens import tokenizer_definition
from tiffin.llm.toxicity import score_toxicity, train_toxicity
from tiffin.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; every third document by id checksum is held out."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(3) == 1
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every fifth document by id checksum is held out."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(5) == 0
    model = train_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens; one row per piece, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, folder, "documents"),
                            tokenizer_definition("byte_bpe_50k.json"), end_id=0, capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and list the documents read back from them."""
    path = f"{checkpoint_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    write_id_files(_table(spark, folder, "documents"),
                   tokenizer_definition("word_bpe_49k.json"), end_id=1, path=path)
    return read_id_files(spark, path).select("doc_id", "start", "n_tokens",
                                             F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources with weights 1, 2 and 3 takes."""
    sizes = staged(_table(spark, folder, "documents").select("doc_id", "source",
                                                             n_words().alias("size")), "sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of turns and learned texts."""
    formatted = format_conversations(turns)
    back = read_formatted(formatted.withColumn("conv_id", F.struct("conv_id", F.length(
        "formatted").cast("long").alias("chars"))))

    def sha256(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    learned = F.array_join("learned", "")
    return back.select(
        "conv_id.conv_id", F.size("turns").cast("long").alias("n_turns"),
        sha256(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), sha256(learned).alias("loss_sha256"),
        F.col("conv_id.chars").alias("formatted_chars"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word sequences."""
    return near_duplicates(_table(spark, folder, "documents"), width=5, percent=75)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of equal label with a cosine of at least 0.93."""
    return near_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every 50th embedding with all others."""
    return highest_products(_table(spark, folder, "embeddings"), every=50, k=5)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every 20th embedding with all others."""
    return nearest_by_blocks(_table(spark, folder, "embeddings"), every=20, k=20)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of all documents whose words most resemble the benchmark texts."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                    percent=5, least_words=20, seed=42)


def run_digests(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: how many, the one with most periods, and digests."""
    found = periodic_runs(docs)

    def further(best: Column, run: Column) -> Column:
        # Exact: whole numbers instead of length / period. The first of equal runs stays.
        return F.when(best["period"].isNull() | (run["length"] * best["period"]
                                                 > best["length"] * run["period"]), run).otherwise(best)

    kind = "struct<start:long,length:long,period:long>"
    nothing = F.struct(*[F.lit(None).cast("long").alias(x) for x in ("start", "length", "period")])
    best = F.aggregate("runs", nothing.cast(kind), further)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
