"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to three bytes long. A context
predicts the next byte from its counts and gives the bytes it has not seen the
escape probability, which the next shorter context divides among them. A text's
code length under a language is the sum of ``-log2 p`` over its bytes, and the
language with the shortest code wins. The counts are frozen after training, so
the trees are compiled once into a table with the code length of every byte
after every known context, and each byte of a text costs a few lookups.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import texts as text_arrays
from strata.llm.storage import prepare
from strata.session import ship_with_tasks
from strata.sources.files import read_table

UNDECIDED = "und"
#: Letters and numerals; whether a match is a letter is asked afterwards.
LETTER = re.compile(r"[^\W\d_]")
#: Bytes scored at once, so that a long text needs little memory.
PIECE = 1 << 19
#: Clean texts need 2 to 4 bits a byte in their own language. Texts that need more may be in another one, or random.
MOST_BITS = 6.0
#: Share of Latin letters in runs of four or more consonants, at most: a few in a hundred in languages, about half in random letters.
MOST_CLUSTERED = 0.2
START = np.zeros(3, np.uint8)


def byte_grams(batches, languages: list[str]):
    """Counts of four-byte strings by language (its number), for ``mapInArrow``; texts start after three zero bytes."""
    for batch in batches:
        texts, names = batch.column(0), np.array(batch.column(1).to_pylist())
        out = []
        for number, language in enumerate(languages):
            own = texts.filter(pa.array(names == language))
            if not len(own):
                continue
            data, bounds = text_arrays.text_bytes(own)
            line = np.insert(data, np.repeat(bounds[:-1], 3), 0).astype(np.uint32)
            codes = (line[:-3] << 24) | (line[1:-2] << 16) | (line[2:-1] << 8) | line[3:]
            codes, counts = np.unique(codes[line[3:] > 0], return_counts=True)
            out.append(pa.record_batch({"lang": pa.array([number] * len(codes), pa.int32()), "gram": codes.astype(np.int64), "n": counts}))
        yield from out


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Next-byte probabilities (rows: contexts) from counts and the next shorter contexts' probabilities."""
    n, distinct = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    new = counts == 0
    left = (shorter * new).sum(1, keepdims=True)
    escape = np.where(left > 0, distinct / np.maximum(n + distinct, 1), 0.0)
    escape = np.where(n == 0, 1.0, escape)
    seen = (1 - escape) * counts / np.maximum(n, 1)
    return np.where(new, escape * shorter / np.maximum(left, 1e-300), seen)


class ContextTrees:
    """The compiled trees of all languages.

    ``two`` and ``three`` lead from the last three bytes to the longest known
    context, whose row in ``bits`` has the code length of each next byte in each
    language. ``table_bytes`` bounds ``bits``: rarer long contexts are left out.
    """

    def __init__(self, languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, table_bytes: int):
        self.languages = languages
        size = len(languages)
        context = gram >> 8

        def known(bits: int, most: int | None = None) -> np.ndarray:
            values, where = np.unique(context & ((1 << bits) - 1), return_inverse=True)
            if most is not None and len(values) > most:
                total = np.bincount(where, n)
                values = np.sort(values[np.argsort(-total, kind="stable")[: max(most, 0)]])
            return values

        ones, twos = known(8), known(16, table_bytes // (2048 * size))
        threes = known(24, table_bytes // (1024 * size) - len(twos) - len(ones) - 1)
        levels = [np.zeros(1, np.int64), ones, twos, threes]
        rows = np.cumsum([0] + [len(x) for x in levels])
        self.bits = np.zeros((rows[-1], 256, size), np.float32)
        for k in range(size):
            own = lang == k
            below = np.full((1, 256), 1 / 256)
            for order, contexts in enumerate(levels):
                value = context[own] & ((1 << 8 * order) - 1)
                at = np.searchsorted(contexts, value)
                there = at < len(contexts)
                there[there] = contexts[at[there]] == value[there]
                counts = np.zeros((len(contexts), 256), np.float32)
                np.add.at(counts, (at[there], (gram[own] & 255)[there]), n[own][there])
                if order:
                    shorter = np.searchsorted(levels[order - 1], contexts & ((1 << 8 * (order - 1)) - 1))
                    below = below[np.minimum(shorter, len(below) - 1)]
                below = _blend(counts, below)
                self.bits[rows[order] : rows[order + 1], :, k] = -np.log2(np.maximum(below, 1e-12))
        one = np.zeros(256, np.int32)
        one[ones] = rows[1] + np.arange(len(ones))
        self.two = np.tile(one, 256)
        self.two[twos] = rows[2] + np.arange(len(twos))
        #: Rows for the first two bytes of a three-byte context; row 0 knows none.
        heads = np.unique(threes >> 8)
        self.head = np.zeros(1 << 16, np.int32)
        self.head[heads] = 1 + np.arange(len(heads))
        self.three = np.full((len(heads) + 1, 256), -1, np.int32)
        self.three[self.head[threes >> 8], threes & 255] = rows[3] + np.arange(len(threes))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each text needs in each language."""
        data, bounds = text_arrays.text_bytes(texts)
        total = np.zeros((len(texts), len(self.languages)))
        line = np.concatenate((START, data)).astype(np.int32)
        bits = self.bits.reshape(-1, len(self.languages))
        for low, high, numbers, starts in text_arrays.pieces(bounds, PIECE):
            last = [line[low + k : high + k].copy() for k in range(3)]
            for k in range(3):  # the first three bytes of a text do not see the text before it
                firsts = bounds[numbers]
                for byte in range(k, 3):
                    at = firsts + (byte - k) - low
                    at = at[(at >= 0) & (at < high - low)]
                    last[2 - byte][at] = 0
            pair = (last[1] << 8) | last[2]
            row = self.three[self.head[(last[0] << 8) | last[1]], last[2]]
            row = np.where(row < 0, self.two[pair], row)
            costs = bits[row * 256 + line[low + 3 : high + 3]]
            total[numbers] += np.add.reduceat(costs, starts, axis=0)
        return total


def train(labelled: DataFrame, documents_per_language: int = 1500, table_bytes: int = 48 << 20) -> ContextTrees:
    """Context trees from a table (id, text, lang).

    About ``documents_per_language`` whole documents of each language, chosen by
    a hash of the id, are counted where they lie; only the counts come to the
    driver. Rows without text or language teach nothing.
    """
    ship_with_tasks(sys.modules[__name__], text_arrays)
    rows = labelled.toDF("id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(sizes)
    if not languages:
        return ContextTrees([UNDECIDED], *np.zeros((3, 1), np.int64), table_bytes)
    share = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, min(1.0, documents_per_language / v))])
    luck = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(luck < F.element_at(share, F.col("lang"))).select("text", "lang")
    grams = sample.mapInArrow(lambda batches: byte_grams(batches, languages), "lang int, gram bigint, n bigint")
    counts = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees(languages, *(counts[c].to_numpy(np.int64) for c in ("lang", "gram", "n")), table_bytes)


def identify(text: Column, trees: ContextTrees) -> Column:
    """A struct column ``lang``, ``score`` and ``bits`` for a text column.

    ``score`` is the language's share of the probability that all trees give the
    text, ``bits`` its code length for each byte in that language. Texts that are NULL, empty or without a letter are ``und`` with 0.
    Equal code lengths go to the language that sorts first.
    """
    ship_with_tasks(sys.modules[__name__], text_arrays)
    # The plain tables (bounded by table_bytes) travel; the class comes with the task's code.
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vars(trees))

    @F.pandas_udf("lang string, score double, bits double")
    def language(texts: pd.Series) -> pd.DataFrame:
        model = ContextTrees.__new__(ContextTrees)
        vars(model).update(shared.value)
        plain = pa.array(texts, pa.large_string(), from_pandas=True)
        lengths = model.code_lengths(plain)
        sizes = np.diff(text_arrays.text_bytes(plain)[1])
        best = lengths.argmin(1)
        odds = np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -1000.0))
        worded = np.array([bool(t) and any(found[0].isalpha() for found in LETTER.finditer(t)) for t in texts], bool)
        names = np.where(worded, np.array(model.languages, object)[best], UNDECIDED)
        return pd.DataFrame({"lang": names, "score": np.where(worded, 1 / odds.sum(1), 0.0), "bits": lengths.min(1) / np.maximum(sizes, 1)})

    return language(text)


def looks_random(text: Column) -> Column:
    """Whether most letters stand among digits, as in dumps, or are Latin with more runs of consonants than any language has."""
    letters = F.regexp_count(text, F.lit("\\p{L}"))
    mixed = F.length(F.regexp_replace(F.array_join(F.regexp_extract_all(text, F.lit("[\\p{L}\\p{N}]*(?:\\p{L}\\p{N}|\\p{N}\\p{L})[\\p{L}\\p{N}]*"), 0), ""), "\\P{L}", ""))
    latin = F.regexp_count(text, F.lit("[A-Za-z]"))
    clustered = F.length(F.array_join(F.regexp_extract_all(text, F.lit("(?i)[b-df-hj-np-tv-xz]{4,}"), 0), ""))
    return (2 * mixed > letters) | ((10 * latin > 9 * letters) & (clustered > MOST_CLUSTERED * latin))


def drop_undecided(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """The documents that have a language, be it one of the learnt ones or not.

    Those without any letter go, and those that no learnt language codes well and
    that look random by themselves.
    """
    name = "language found"
    if trees.languages == [UNDECIDED]:
        return docs.where(F.col(text_col).rlike("\\p{L}") & ~looks_random(F.col(text_col)))
    found = docs.withColumn(name, identify(F.col(text_col), trees))
    known = F.col(f"`{name}`.bits") <= MOST_BITS
    return found.where((F.col(f"`{name}`.lang") != UNDECIDED) & (known | ~looks_random(F.col(text_col)))).drop(name)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model may learn from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts == part


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    trees = train(docs.where(~held_out("doc_id", 4, 2)).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), identify(F.col("text"), trees).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.lang").alias("lang_pred"), "f.score")
