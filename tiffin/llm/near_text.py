"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components, spread_join, staged
from tiffin.llm.text import mixed, text_shingles

BANDS, ROWS = 48, 5
LOW_BITS = 4
HASHES = BANDS * ROWS
WORDS_IN_SIGNATURE = HASHES * LOW_BITS // 64
FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
SHIFTS = mixed(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64))
# Estimates scatter by about 0.03; pairs this far below the threshold are not alike.
MARGIN = 0.2
ALIKE = 0.75 - MARGIN
# What is similar to a text this close to another one looks like that one too.
SETTLED = 0.95
BLOCK_SIGNATURES = 4_000
BLOCK_SHINGLES = 1_500_000
BLOCK_TEXTS = 1_500

def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a shingle set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 512):
        values = FACTORS[:, None] * shingles[None, k:k + 512]
        values += SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def packed_low_bits(least: np.ndarray) -> bytes:
    """Keep the low bits of every minimum, packed into 64-bit words."""
    shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    low = (least & np.uint64((1 << LOW_BITS) - 1)).reshape(-1, len(shifts))
    return np.bitwise_or.reduce(low << shifts, axis=1).tobytes()


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of packed signatures, corrected for chance matches.

    Unequal minima still agree in their low bits once in 2**b times.
    """
    differs = a ^ b
    differs |= differs >> np.uint64(2)
    differs |= differs >> np.uint64(1)
    differs &= np.uint64(0x1111111111111111)
    equal = 1 - np.bitwise_count(differs).sum(axis=-1, dtype=np.int32) / HASHES
    chance = 1 / (1 << LOW_BITS)
    return (equal - chance) / (1 - chance)


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Shingle count, set checksum, band keys and packed signature of every text."""
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            rows = []
            for own in text_shingles(batch.column("text"), width):
                if not len(own):
                    rows.append((0, None, None, None))
                    continue
                least = minima(own)
                keys = np.zeros(BANDS, np.uint64)
                for k in range(ROWS):
                    keys = mixed(keys ^ least[k::ROWS])
                rows.append((len(own), hashlib.md5(own.tobytes()).digest(),
                             (keys ^ bands).view(np.int64), packed_low_bits(least)))
            count, checksum, keys, signature = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()),
                 pa.array(checksum, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "shingle_set", "bands", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        computed, "doc_id long, n_shingles long, shingle_set binary, bands array<long>, "
                  "signature binary")


def alike_groups(signatures: np.ndarray) -> np.ndarray:
    """Connect texts that look alike by their signatures; returns one text of each group.

    Each text is compared with all that are left. Those it nearly equals need
    no comparison of their own: whatever is similar to them looks like it too.
    """
    group = np.arange(len(signatures))
    left = np.arange(len(signatures))
    while len(left) > 1:
        similarity = estimated_similarity(signatures[left[0]], signatures[left[1:]])
        joined = np.unique(group[left[1:][similarity >= ALIKE]])
        if len(joined):
            group[np.isin(group, joined)] = group[left[0]]
        left = left[1:][similarity < SETTLED]
    return group


def candidate_links(texts: DataFrame) -> DataFrame:
    """Links that connect all documents which share a band and look alike by their signatures.

    Every document of a band bucket is compared with the smallest one. Those
    that nearly equal it are settled: whatever is similar to them looks like
    the smallest one too and is linked with it. All others of the bucket are
    compared with each other, in blocks if they are many. Buckets with the same
    documents left are compared once.
    """
    members = texts.select("doc_id", F.explode("bands").alias("band")).distinct()
    hubs = (members.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    members = staged(members.join(hubs, "band").where("doc_id <> hub"), "members")
    signatures = texts.select("doc_id", "signature")
    both = (members.select("doc_id", "hub").distinct()
            .join(signatures.toDF("doc_id", "of_a"), "doc_id")
            .join(signatures.toDF("hub", "of_b"), "hub"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64)
                    .reshape(-1, WORDS_IN_SIGNATURE) for c in ("of_a", "of_b"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("hub"),
                 pa.array(estimated_similarity(a, b), pa.float64())],
                ["doc_id", "hub", "similarity"])

    # An id may stand for several texts; it is settled if all of them are.
    with_hub = staged(
        both.mapInArrow(compared, "doc_id long, hub long, similarity double")
        .groupBy("doc_id", "hub").agg(F.max("similarity").alias("most"),
                                      F.min("similarity").alias("least")), "compared")
    rest = members.join(with_hub.where(F.col("least") >= SETTLED), ["doc_id", "hub"], "left_anti")
    sizes = (rest.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
             .select("band", F.ceil(F.col("n") / BLOCK_SIGNATURES).alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    buckets = (rest.join(sizes, "band").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .groupBy("band", F.least("block", "other"), F.greatest("block", "other"))
               .agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
               .select("ids").distinct())

    def links(table: pa.Table) -> pa.Table:
        names = table.column("doc_id").to_numpy()
        own = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64)
        return pa.table({"a": names, "b": names[alike_groups(own.reshape(len(names), -1))]})

    among = (buckets.select(F.xxhash64("ids").alias("bucket"), F.explode("ids").alias("doc_id"))
             .join(signatures, "doc_id").groupBy("bucket").applyInArrow(links, "a long, b long"))
    return (with_hub.where(F.col("most") >= ALIKE).select(F.col("doc_id").alias("a"),
                                                          F.col("hub").alias("b"))
            .union(among.where("a <> b")))


def similar_components(sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> np.ndarray:
    """Connect texts whose full sets are similar enough; returns the first text of each group.

    Pairs are tested in falling order of estimated similarity, and only while
    their texts are not connected yet, so a large group of copies needs little
    more than one test per text.
    """
    group = np.arange(len(sets))

    def linked(a: int, b: int) -> bool:
        small, large = sorted((sets[a], sets[b]), key=len)
        if 100 * len(small) < percent * len(large):
            return False
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        both = int((large[at] == small).sum())
        return 100 * both >= percent * (len(small) + len(large) - both)

    def test(pairs: np.ndarray) -> None:
        for a, b in pairs.tolist():
            if group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group[group == high] = low

    if len(sets) == 2:
        test(np.array([[0, 1]]))
        return group
    near = np.full((len(sets), len(sets)), -1, np.int8)
    for k in range(len(sets) - 1):
        near[k, k + 1:] = 100 * estimated_similarity(signatures[k], signatures[k + 1:])
    for least in (*range(95, percent - int(100 * MARGIN), -5), percent - int(100 * MARGIN)):
        pairs = np.argwhere((near >= least) & (group[:, None] != group[None, :]))
        near[near >= least] = -1
        test(pairs)
    return group


def confirmed_links(docs: DataFrame, texts: DataFrame, candidates: DataFrame, width: int,
                    percent: int) -> DataFrame:
    """Links between documents, tested on the full sets within each group of candidates.

    A group is one task's work unless it is large. Then its documents are
    dealt into blocks of bounded size, and every pair of blocks is one task,
    so all pairs are still covered.
    """
    groups = staged(connected_components(candidates), "candidates")
    sizes = (groups.join(texts.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
             .groupBy("component").agg(F.greatest(
                 F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES),
                 F.ceil(F.count("*") / BLOCK_TEXTS)).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    members = (groups.join(sizes, "component").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.col("node").alias("doc_id"), "component",
                       F.least("block", "other").alias("i"),
                       F.greatest("block", "other").alias("j")))
    wanted = groups.select(F.col("node").alias("doc_id"))
    found = (docs.select("doc_id", "text").join(wanted, "doc_id").join(members, "doc_id")
             .dropDuplicates(["doc_id", "text", "component", "i", "j"]))

    def links(table: pa.Table) -> pa.Table:
        sets = [x for c in table.column("text").chunks for x in text_shingles(c, width)]
        names = table.column("doc_id").to_numpy()
        used = [k for k, own in enumerate(sets) if len(own)]
        signatures = np.frombuffer(b"".join(
            packed_low_bits(minima(sets[k])) for k in used), np.uint64)
        group = similar_components([sets[k] for k in used],
                                   signatures.reshape(len(used), WORDS_IN_SIGNATURE), percent)
        return pa.table({"a": names[used], "b": names[used][group]})

    return found.groupBy("component", "i", "j").applyInArrow(links, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word sequences overlap.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document's set holds its distinct sequences of ``width`` words (A-Z in
    lower case), or its whole text if it has fewer. Two documents are linked
    if they share ``percent`` per cent of their joint set. Returns per row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links) and ``kept`` (whether that is the document itself). Texts without
    words are linked with nothing. Rows with the same id count as one document.
    Rows without an id belong to the documents with an equal set, if there are
    any, and have a null component otherwise.

    Equal sets are merged first, so copies cost nothing further. Bands of a
    MinHash signature propose pairs, their low bits estimate the similarity,
    and the full sets decide. A similar pair shares no band once in 400,000.
    """
    prints = staged(fingerprints(docs, width), "fingerprints")
    sets = (prints.where("shingle_set IS NOT NULL")
            .groupBy("shingle_set").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")))
    sets = staged(sets, "sets")
    texts = (spread_join(prints, sets, "shingle_set").where("doc_id = least")
             .dropDuplicates(["doc_id", "shingle_set"])
             .select("doc_id", "n_shingles", "bands", "signature"))
    texts = staged(texts, "texts")
    links = confirmed_links(docs, texts, candidate_links(texts), width, percent)
    # An id that stands for several texts connects their sets.
    worded = prints.where("shingle_set IS NOT NULL").select("doc_id", "shingle_set")
    several = (worded.groupBy("doc_id")
               .agg((F.min("shingle_set") != F.max("shingle_set")).alias("several"))
               .where("several").select("doc_id"))
    same_id = (worded.join(several, "doc_id").distinct().join(sets, "shingle_set")
               .select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    groups = connected_components(links.union(same_id)).select(
        F.col("node").alias("least"), "component")
    classes = sets.join(groups, "least", "left")
    component = F.coalesce("component", "least", "doc_id")
    known = prints.select("doc_id", "n_shingles", "shingle_set")
    found = spread_join(known, classes, "shingle_set")
    alone = known.where("shingle_set IS NULL")
    return (found.unionByName(alone, allowMissingColumns=True)
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
