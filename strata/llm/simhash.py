"""SimHash near-duplicates: documents whose word-shingle fingerprints differ in few bits.

A fingerprint has 64 bits; bit k is set when it is set in more than half of the
hashes of the document's word shingles. Two fingerprints that differ in at most
``max_bits`` bits are linked, and a document's group is everything reachable
over such links.

Links are found by pigeonhole: the 64 bits are cut into ``max_bits + 3`` pieces,
so a close pair agrees on at least three whole pieces. Every choice of three
pieces is a block key; fingerprints are joined on equal keys and the pairs are
verified by their Hamming distance. A block with very many different
fingerprints (a large family of near copies) is not paired up. Its members are
split by the exact rule that two fingerprints within two bits of each other
have a common neighbour at one bit or less, which links them in linear work.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import prepare, stored
from strata.session import ship_with_tasks
from strata.sources.files import read_table

HASH_SEED = 42
#: Shingles hashed at once, so that a very long text needs little memory.
PIECE = 1 << 16


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of one text as an unsigned integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), PIECE):
        hashes = [digest(line[a:b], seed) for a, b in zip(starts[at : at + PIECE], ends[at : at + PIECE], strict=True)]
        rows = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """SimHash fingerprints of a text column as bigint (the 64 bits, two's complement)."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        values = [text_fingerprint(t, words_per_shingle) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return simhash(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def block_masks(max_bits: int) -> list[int]:
    """Masks of the block keys: three of ``max_bits + 3`` pieces of the 64 bits."""
    pieces = max_bits + 3
    cuts = [64 * i // pieces for i in range(pieces + 1)]
    piece = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [_signed(a | b | c) for a, b, c in combinations(piece, 3)]


def close_fingerprints(distinct: DataFrame, max_bits: int = 2, crowded: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one bigint column ``fp`` without repeats. Blocks of up to
    ``crowded`` fingerprints give every close pair. The members of larger
    blocks are linked through common neighbours instead (see the module's
    text), which is exact for ``max_bits`` of 2 and needs no pairs.
    """
    if max_bits != 2:
        raise ValueError("links are exact for a distance of two bits")
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(block_masks(max_bits))])
    blocked = distinct.select("fp", F.explode(keys).alias("k")).select("fp", "k.i", "k.v")
    sizes = blocked.groupBy("i", "v").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(blocked.join(sizes, ["i", "v"]), "fingerprint-blocks")
    few = members.where(F.col("n") <= crowded)
    pairs = (
        few.select("i", "v", F.col("fp").alias("a"))
        .join(few.select("i", "v", F.col("fp").alias("b")), ["i", "v"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    flips = F.array(*[F.lit(_signed(1 << k)) for k in range(64)], F.lit(0).cast("bigint"))
    around = (
        members.where(F.col("n") > crowded)
        .select("fp")
        .distinct()
        .select("fp", F.explode(flips).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"))
    )
    stars = (
        around.groupBy("near")
        .agg(F.collect_list("fp").alias("fps"))  # at most 65 fingerprints have a common neighbour
        .where(F.size("fps") > 1)
        .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
        .where("a <> b")
    )
    return pairs.union(stars).distinct()


def _groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint (``fp``) of the rows (doc, fp) with its group's smallest fingerprint and id (``component``, ``component_id``)."""
    distinct = stored(rows.groupBy("fp").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    links = stored(close_fingerprints(distinct.select("fp"), max_bits), "fingerprint-links")
    grouped = stored(
        connected_components(links).withColumnRenamed("node", "fp").join(distinct, "fp"), "fingerprint-components"
    )
    smallest = grouped.groupBy("level", "root").agg(F.min("fp").alias("component"), F.min("first").alias("component_id"))
    joined = grouped.join(smallest, ["level", "root"]).select("fp", "component", "component_id")
    component = F.coalesce("component", "fp").alias("component")
    return stored(
        distinct.join(joined, "fp", "left").select("fp", component, F.coalesce("component_id", "first").alias("component_id")),
        "fingerprint-groups",
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``fp`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included. Equal fingerprints are collapsed before any join, so thousands of
    copies cost one fingerprint. A NULL or empty text has fingerprint 0 and is
    linked like any other. Repeated rows each give a row. NULL ids are never
    the smallest unless a group has no other. An empty table gives no rows;
    other columns of ``docs`` are ignored.
    """
    ship_with_tasks(sys.modules[__name__])
    rows = stored(
        docs.select(F.col(id_col).alias("doc"), fingerprints(F.col(text_col), words_per_shingle).alias("fp")), "fingerprints"
    )
    return rows.join(_groups(rows, max_bits), "fp").select(F.col("doc").alias(id_col), "fp", "component_id")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The documents without near duplicates: one row of each group stays, that with the smallest id.

    Rows are told apart by id and text, so an id may repeat or be NULL (a NULL id
    stays only where its group has no other). Of rows equal in both, one stays.
    """
    ship_with_tasks(sys.modules[__name__])
    text_hash = F.coalesce(F.xxhash64(text_col), F.lit(0))
    hashed = docs.select(F.col(id_col).alias("doc"), text_hash.alias("hash"), fingerprints(F.col(text_col), words_per_shingle).alias("fp"))
    rows = stored(hashed, "fingerprints")
    counted = rows.groupBy("doc", "hash", "fp").agg(F.count("*").alias("n")).join(_groups(rows, max_bits).drop("component_id"), "fp")
    counted = stored(counted.withColumn("place", F.struct(F.isnull("doc"), "doc", "hash")), "fingerprint-rows")
    chosen = counted.groupBy("component").agg(F.min("place").alias("chosen")).select(F.col("chosen.doc").alias("id"), F.col("chosen.hash").alias("text hash"))
    # Joined by row, not by group: a group may hold much of the corpus. Rows to
    # leave out at first are those not chosen, and chosen ones that repeat.
    is_chosen = F.col("doc").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text hash"))
    out = counted.join(chosen, is_chosen, "left").withColumn("stays", F.col("text hash").isNotNull()).where("not stays or n > 1")
    out = stored(out.select(F.col("doc").alias("out id"), F.col("hash").alias("out hash"), "stays"), "near-duplicates")
    same = F.col(id_col).eqNullSafe(F.col("out id")) & (text_hash == F.col("out hash"))
    single, repeated = docs.join(out, same, "left_anti"), out.where("stays")
    if repeated.isEmpty():
        return single
    again = docs.join(repeated, same, "left_semi").select(F.col(id_col).alias("id"), text_hash.alias("hash"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return single.union(again.groupBy("id", "hash").agg(F.first("row").alias("row")).select("row.*"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (16 hex digits), component_id."""
    prepare(spark)
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
