"""Mixing sources to target weights by pivotal rounding.

Every source gets a target in words, so each of its documents should appear
``target / source size`` times. The whole part of that rate is certain. The
fractions are settled by pivotal rounding: two documents exchange expected words
until one of them is certainly in or out, and the other goes on with what is
left. The exchange keeps the expected words.

Documents are settled in small blocks. What is left of each block meets the rest
of other blocks in the next level of a tree, until one document per source
remains. One block of each source waits until then. It is settled from the
longest document to the shortest, each taking over the words that the earlier
ones left open, so a source misses its target by less than one document, usually
a short one. All randomness is a hash of ids: a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import prepare, stored
from strata.sources.files import read_table

#: Documents of one block, on average, and blocks that meet at the next level.
BLOCK = 64
WORD = "[^ \\t\\n\\x0B\\f\\r]+"


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target words per source, from a table (source, source_size) with a row for each source.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    share ``share`` times all words by them. No target exceeds ``most`` times its
    source; what is above is shared again among the others.
    """
    every = Window.partitionBy()
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("limit", F.col("source_size") * float(most)).withColumn("total", F.sum("source_size").over(every) * float(share))
    # In the order in which sources reach their limit, each one's share of what the earlier ones leave.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    full = weighted.withColumn("full", F.col("limit") * others <= F.col("weight") * (F.col("total") - before))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(every), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * rest / open_weight))
    return full.select("source", "source_size", target.alias("target"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _settle(state: Column, new: Column) -> Column:
    """One pivotal step between the document carried so far and a new one."""
    old = state["rest"]

    def decided(m: Column) -> Column:
        # to_old: words that may move to the old document, to_new: to the new one.
        up = new["luck"] * (m["to_old"] + m["to_new"]) < m["to_new"]
        moved = F.when(up, m["to_old"]).otherwise(-m["to_new"])
        old_ends = F.when(up, m["old_room"] <= m["new_has"]).otherwise(m["old_has"] <= m["new_room"])

        def document(d: Column, p: Column) -> Column:
            return F.struct(d["size"].alias("size"), d["luck"].alias("luck"), d["id"].alias("id"), d["rows"].alias("rows"), p.alias("p"))

        kept = F.when(old_ends, document(new, new["p"] - moved / (new["size"] * new["rows"]))).otherwise(
            document(old, old["p"] + moved / (old["size"] * old["rows"]))
        )
        done = F.when(old_ends, document(old, F.when(up, 1.0).otherwise(0.0))).otherwise(document(new, F.when(up, 0.0).otherwise(1.0)))
        return F.struct(kept.alias("rest"), F.concat(state["done"], F.array(done)).alias("done"))

    old_words, new_words = old["size"] * old["rows"], new["size"] * new["rows"]
    masses = F.struct(
        (old_words * old["p"]).alias("old_has"),
        (old_words * (1 - old["p"])).alias("old_room"),
        (new_words * new["p"]).alias("new_has"),
        (new_words * (1 - new["p"])).alias("new_room"),
    )
    both = _let(
        masses,
        lambda m: F.struct(
            m["old_has"].alias("old_has"),
            m["old_room"].alias("old_room"),
            m["new_has"].alias("new_has"),
            m["new_room"].alias("new_room"),
            F.least(m["old_room"], m["new_has"]).alias("to_old"),
            F.least(m["new_room"], m["old_has"]).alias("to_new"),
        ),
    )
    return _let(both, decided)


def _close(state: Column, new: Column) -> Column:
    """Take or leave a document at random, and pass the words that this leaves open to the next, shorter one."""
    words = new["size"] * new["rows"]

    def rounded(open_words: Column) -> Column:
        taken = F.when(open_words >= new["luck"] * words, 1.0).otherwise(0.0)
        return F.struct((open_words - taken * words).alias("open"), F.concat(state["done"], F.array(new.withField("p", taken))).alias("done"))

    return _let(state["open"] + words * new["p"], rounded)


DOCUMENT = "struct<size:bigint,luck:double,id:bigint,rows:bigint,p:double>"


def pivotal_rounding(units: DataFrame, largest: int) -> DataFrame:
    """Settle fractional probabilities ``p`` to 0 or 1 within each source.

    ``units``: source, id, size, rows, p, and ``block``, the number of its block
    among those of its source. ``largest``: the most documents of any source.
    """
    luck = F.xxhash64(F.lit(8), "id", "size").bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    waiting = units.select("source", "block", F.struct("size", luck.alias("luck"), "id", "rows", "p").cast(DOCUMENT).alias("d"))
    settled = []
    held, waiting = waiting.where("block = 0"), waiting.where("block > 0")
    blocks = -(-largest // BLOCK)
    none = F.array().cast(f"array<{DOCUMENT}>").alias("done")
    while blocks > 1:
        gathered = waiting.groupBy("source", "block").agg(F.collect_list("d").alias("ds"))
        start = F.struct(F.element_at("ds", 1).alias("rest"), none)
        folded = F.aggregate(F.slice("ds", 2, F.greatest(F.size("ds") - 1, F.lit(0))), start, _settle)
        level = stored(gathered.withColumn("ds", F.sort_array("ds")).select("source", "block", folded.alias("s")), "mixing-level")
        settled.append(level.select("source", F.explode("s.done").alias("d")))
        blocks = -(-blocks // BLOCK)
        waiting = level.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("s.rest").alias("d"))
    last = waiting.union(held).groupBy("source").agg(F.sort_array(F.collect_list("d"), asc=False).alias("ds"))
    folded = F.aggregate("ds", F.struct(F.lit(0.0).alias("open"), none), _close)
    settled.append(stored(last.select("source", F.explode(folded["done"]).alias("d")), "mixing-level"))
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out.select("source", "d.id", "d.size", "d.rows", F.col("d.p").cast("int").alias("extra"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns a row for each document: id, source, size (words), source_size,
    target (words of its source) and copies. NULL texts have no words; documents
    without words are taken as often as their source's rate has whole copies.
    Rows that repeat under one id and size are taken equally often. A NULL
    source is a source. An empty table gives no rows.
    """
    prepare(docs.sparkSession)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(source_col).alias("source"), F.col(id_col).cast("bigint").alias("id"), size.alias("size"))
    units = stored(rows.groupBy("source", "id", "size").agg(F.count("*").alias("rows")), "mixing-units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    sizes = stored(sizes, "mixing-sources")
    largest = sizes.agg(F.max("units")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    targets = stored(
        source_targets(sizes.drop("units"), weights, share, most)
        .withColumn("rate", rate)
        .select(F.col("source").alias("of"), "source_size", "target", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("p")),
        "mixing-targets",
    )
    counts = sizes.select(F.col("source").alias("from"), "units")
    targets = targets.join(counts, F.col("of").eqNullSafe(F.col("from"))).drop("from")
    rated = units.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    block = F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("units") / BLOCK))
    open_units = rated.where("p > 0 and size > 0").select("source", "id", "size", "rows", "p", block.alias("block"))
    rounded = pivotal_rounding(open_units, largest).select("source", "id", "size", "rows", "extra")
    certain = rated.where("not (p > 0 and size > 0)").select("source", "id", "size", "rows", F.lit(0).alias("extra"))
    return (
        rounded.union(certain)
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copy", F.explode(F.expr("sequence(1L, rows)")))
        .select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))
    )


def take_mix(docs: DataFrame, weights: list[float], share: float, id_col: str = "doc_id") -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    Rows that share an id are taken equally often.
    """
    name = "copies taken"
    mixed = mix_sources(docs, weights, share, id_col=id_col).groupBy(F.col("id").alias("mixed id")).agg(F.max("copies").alias(name))
    taken = docs.join(mixed.where(F.col(name) > 0), F.col(id_col).cast("bigint").eqNullSafe(F.col("mixed id")))
    return taken.withColumn("copy taken", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(name)))).select(*docs.columns)


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to 150 % of their words, sources weighted 5, 2, 1 in turn, none above twice its size."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), [5, 2, 1], share=1.5)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
