"""Shards of near-equal bytes by histogram sort.

Documents are ordered by the hash of their text, then by id. The driver holds a
few candidate boundaries, the executors count the exact bytes and rows between
them, and the candidates are refined until every boundary is within the
tolerance. Only then do the documents move, once, straight to their place.

Equal texts are neighbours in that order, and a boundary prefers their edge: a
group of copies stays in one shard unless this would make the shards uneven
beyond the tolerance. A group of any size is then cut between two ids.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.ranges import part_of
from strata.llm.storage import prepare, stored
from strata.sources.files import read_table

HALF = 1 << 63
#: Bits of the 128-bit order key (text hash, then id) that one round resolves.
ROUND_BITS = 8


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the order key's current word, in key order."""
    word, used = ("hash", bits) if bits <= 64 else ("id", bits - 64)
    return F.shiftright(F.col(word), 64 - used) if used < 64 else F.col(word)


def splitters(keys: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """The lowest (hash, id) of parts 1, 2, ... so that all parts have near-equal size.

    ``keys`` has the bigint columns hash, id and size. Each boundary is at most
    ``tolerance`` of a part away from its ideal place, or else at the nearest
    edge of the one row that covers this place.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / parts
    found: dict[int, int] = {}
    # part -> (prefix as an unsigned number, size of all rows below it)
    open_parts = {k: (0, 0) for k in range(1, parts)} if total else {}
    bits = 0
    while open_parts:
        step = bits + ROUND_BITS
        half = 1 << ((bits if bits <= 64 else bits - 64) - 1) if bits else 0
        seen = keys
        if bits and bits <= 64:
            seen = keys.where(_prefix(bits).isin(sorted({p - half for p, _ in open_parts.values()})))
        elif bits:
            pairs = sorted({((p >> (bits - 64)) - HALF, (p & ((1 << (bits - 64)) - 1)) - half) for p, _ in open_parts.values()})
            blocks = [(F.col("hash") == F.lit(h)) & (_prefix(bits) == F.lit(i)) for h, i in pairs]
            seen = keys.where(reduce(or_, blocks))
        hashes = F.col("hash") if step > 64 else F.lit(0).cast("bigint")
        counted = seen.groupBy(hashes.alias("h"), _prefix(step).alias("p")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        inside: dict[int, list[tuple[int, int, int]]] = {}
        for h, p, size, n in counted.collect():  # a few rows for each boundary
            unsigned = p + (1 << (step - 1)) if step <= 64 else ((h + HALF) << (step - 64)) + p + (1 << (step - 65))
            inside.setdefault(unsigned >> ROUND_BITS, []).append((unsigned, size, n))
        left = {}
        for part, (prefix, below) in open_parts.items():
            ideal = total * part / parts
            for unsigned, size, n in sorted(inside[prefix]):
                if below + size >= ideal:
                    break
                below += size
            first, last = ideal - below, below + size - ideal
            if min(first, last) <= slack or n == 1 or step == 128:
                found[part] = (unsigned if first <= last else unsigned + 1) << (128 - step)
            else:
                left[part] = (unsigned, below)
        open_parts, bits = left, step
    top = (1 << 128) - 1
    return [(((key := min(found[k], top)) >> 64) - HALF, (key & ((1 << 64) - 1)) - HALF) for k in sorted(found)]


def shard_documents(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.01, keep: list[str] | None = None
) -> DataFrame:
    """The documents with their ``shard`` and gapless ``slot`` in it, stored in that order.

    A document's size is its UTF-8 bytes plus 1; a NULL text has none. ``keep``
    names the columns that travel (default: all); columns called shard or slot
    are replaced. NULL ids come first among equal texts. Rows that repeat under
    one id are kept and stay together. Fewer documents than shards leave some
    shards empty, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare(spark)
    keep = [c for c in keep or docs.columns if c.lower() not in ("shard", "slot")]
    keyed = docs.select(
        F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("hash"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(-HALF)).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
    )
    keys = stored(keyed.select("hash", "id", "size"), "shard-keys")
    # Several parts make a shard, so that no task has to hold a whole one.
    pieces = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    parts = shards * pieces
    bounds = [F.struct(F.lit(h).cast("bigint"), F.lit(i).cast("bigint")) for h, i in splitters(keys, parts, tolerance / 2)]
    part = part_of(F.struct("hash", "id"), bounds)
    rows = dict(keys.groupBy(part.alias("part")).count().collect())
    first, slot = [], 0
    for k in range(parts):
        slot = 0 if k % pieces == 0 else slot
        first.append(slot)
        slot += rows.get(k, 0)
    starts = F.array(*[F.lit(x).cast("bigint") for x in first])
    placed = keyed.withColumn("part", part).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "hash", "id")
    # The number in the partition is the low 33 bits of this id.
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("number", number).select(
        "row.*",
        F.floor(F.col("part") / pieces).cast("int").alias("shard"),
        (F.element_at(starts, F.col("part") + 1) + F.col("number")).alias("slot"),
    )


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes: where each goes, its size and its checksum."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "text",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("bigint").alias("text_crc32"),
    )
    placed = shard_documents(docs, 16, keep=["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
