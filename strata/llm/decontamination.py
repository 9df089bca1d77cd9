"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Every run of ten benchmark words is a pattern. Documents and patterns are
brought to the same form (lower case, words between single spaces) and the
search looks at the last bytes of a window as long as the shortest pattern: a
table tells how far the window can move because no pattern has these bytes
nearer to its end. Where it cannot move, the patterns of that block's bucket are
compared with the text. Many windows advance at once, one for each piece of text.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import texts as text_arrays
from strata.llm.storage import prepare
from strata.session import ship_with_tasks
from strata.sources.files import read_table

WINDOW_WORDS = 10
#: Bytes that decide a shift, bits of the shift table, and the text one window slides over.
BLOCK, TABLE_BITS, LANE = 8, 20, 2048
#: Patterns travel to the executors in slices of about this many bytes; each slice is a pass over the texts.
SLICE_BYTES = 32 << 20
FOUND = "struct<n_words:bigint,hits:array<struct<first:bigint,last:bigint>>,items:array<string>>"

SPACE = 32
#: What each byte becomes: words are digits, letters and everything beyond ASCII.
LOWER = np.full(256, SPACE, np.uint8)
LOWER[48:58], LOWER[97:123], LOWER[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
LOWER[65:91] = np.arange(97, 123)


def spaced_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as `` word word `` each: the bytes, where every word's leading space is, and words before each text."""
    gaps = np.insert(LOWER[data], np.repeat(bounds[:-1], 2), SPACE)
    keep = np.ones(len(gaps), bool)
    keep[1:] = (gaps[1:] != SPACE) | (gaps[:-1] != SPACE)
    # Two spaces before each text: no pattern reaches across.
    starts = bounds[:-1] + 2 * np.arange(len(bounds) - 1)
    keep[starts] = keep[starts + 1] = True
    line = np.append(gaps[keep], np.full(2 * BLOCK, SPACE, np.uint8))
    words = np.flatnonzero((line[:-1] == SPACE) & (line[1:] != SPACE))
    edges = np.append(np.cumsum(keep)[starts] - 1, len(line)) if len(starts) else np.zeros(1, np.int64)
    return line, words, np.searchsorted(words, edges)


def blocks(line: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Table places of the ``size`` bytes before each end."""
    value = np.zeros(len(ends), np.uint64)
    for back in range(size, 0, -1):
        value = (value << np.uint64(8)) | line[ends - back]
    return (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def shift_table(patterns: list[bytes]) -> tuple[int, int, np.ndarray, dict[int, list[bytes]]]:
    """Window length, block length, shifts and suffix buckets of patterns of similar length."""
    window = min(map(len, patterns))
    size = min(BLOCK, window)
    heads = np.frombuffer(b"".join(p[:window] for p in patterns), np.uint8)
    firsts = np.arange(len(patterns)) * window
    shifts = np.full(1 << TABLE_BITS, window - size + 1, np.int32)
    for end in range(size, window + 1):
        shifts[blocks(heads, firsts + end, size)] = window - end
    buckets: dict[int, list[bytes]] = {}
    for place, pattern in zip(blocks(heads, firsts + window, size).tolist(), patterns, strict=True):
        buckets.setdefault(place, []).append(pattern)
    return window, size, shifts, buckets


def occurrences(line: np.ndarray, table: tuple) -> list[tuple[int, bytes]]:
    """All (position, pattern) in the text."""
    window, size, shifts, buckets = table
    lanes = np.arange(0, len(line), LANE)
    at, stop = lanes + window, np.minimum(lanes + LANE + window, len(line) + 1)
    text, found = line.tobytes(), []
    while True:
        going = at < stop
        at, stop = at[going], stop[going]
        if not len(at):
            return found
        places = blocks(line, at, size)
        moves = shifts[places]
        for k in np.flatnonzero(moves == 0).tolist():
            start = int(at[k]) - window
            found += [(start, p) for p in buckets.get(int(places[k]), ()) if text.startswith(p, start)]
        at = at + np.maximum(moves, 1)


def search(texts: pa.Array, earlier: pa.Array | None, tables: list, owners: dict[bytes, list[str]]) -> pa.Array:
    """Words, hit runs of words [first, last) and matched items of each text, added to those of an earlier slice."""
    data, bounds = text_arrays.text_bytes(texts)
    line, words, edges = spaced_words(data, bounds)
    matches = [m for table in tables for m in occurrences(line, table)]
    covered = np.zeros(len(words) + 1, np.int64)
    items: dict[int, set[str]] = {}
    if matches:
        first = np.searchsorted(words, [at for at, _ in matches])
        last = first + np.array([p.count(b" ") - 1 for _, p in matches])
        np.add.at(covered, first, 1)
        np.add.at(covered, last, -1)
        for doc, (_, pattern) in zip((np.searchsorted(edges, first, "right") - 1).tolist(), matches, strict=True):
            items.setdefault(doc, set()).update(owners[pattern])
    hit = np.cumsum(covered) > 0
    out = []
    for doc in range(len(texts)):
        low, high = int(edges[doc]), int(edges[doc + 1])
        mask, names = hit[low:high], items.get(doc, set())
        before = earlier[doc].as_py() if earlier is not None else None
        if before and before["hits"]:
            mask = mask.copy()
            names = names | set(before["items"])
            for run in before["hits"]:
                mask[run["first"] : run["last"]] = True
        runs = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).view(np.int8))).tolist()
        hits = [{"first": a, "last": b} for a, b in zip(runs[::2], runs[1::2], strict=True)]
        out.append({"n_words": high - low, "hits": hits, "items": sorted(names)})
    run_type = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(run_type)), ("items", pa.list_(pa.string()))]))


def item_patterns(text: str | None, window_words: int) -> set[bytes]:
    """The windows of a benchmark item in the searched form; a shorter item is one window, an item without words none."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = LOWER[data].tobytes().split(b" ") if len(data) else []
    words = [w for w in words if w]
    last = max(1, len(words) - window_words + 1) if words else 0
    return {b" " + b" ".join(words[i : i + window_words]) + b" " for i in range(last)}


def _searcher(owners: dict[bytes, list[str]], again: bool):
    groups: dict[int, list[bytes]] = {}
    for pattern in sorted(owners):
        groups.setdefault(len(pattern).bit_length(), []).append(pattern)
    compiled: list = []

    def tables() -> list:
        if not compiled:  # once for each Python worker, not shipped
            compiled.extend(shift_table(g) for g in groups.values())
        return compiled

    if again:

        @F.arrow_udf(FOUND)
        def find_more(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            return search(texts, earlier, tables(), owners)

        return find_more

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return search(texts, None, tables(), owners)

    return find


def benchmark_words(
    benchmark: DataFrame, text: Column, item_col: str = "item_id", text_col: str = "text", window_words: int = WINDOW_WORDS
) -> Column:
    """A struct column over documents: ``n_words``, ``hits`` (runs of word numbers) and ``items``.

    A word is hit when it lies in an occurrence of ``window_words`` consecutive
    words of a benchmark item. The benchmark is read in slices of bounded size,
    each a further pass over the text, so it may have any size. NULL texts have
    no words; NULL or empty items match nothing; items without an id count as
    hits but are not named; texts of equal items name all of them.
    """
    ship_with_tasks(sys.modules[__name__], text_arrays)
    found, owners, size = None, {}, 0

    def searched() -> Column:
        return _searcher(owners, False)(text) if found is None else _searcher(owners, True)(text, found)

    for item, passage in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        for pattern in item_patterns(passage, window_words):
            size += 0 if pattern in owners else len(pattern)
            owners.setdefault(pattern, []).extend([item] if item is not None else [])
        if size >= SLICE_BYTES:
            found, owners, size = searched(), {}, 0
    return searched() if owners or found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark passage occurs."""
    name = "benchmark words found"
    return docs.withColumn(name, benchmark_words(benchmark, F.col(text_col))).where(F.size(f"`{name}`.hits") == 0).drop(name)


def benchmark_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and these items' digest."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", benchmark_words(read_table(spark, tables_dir, "benchmark"), F.col("text")).alias("f"))
    n_hit = F.aggregate("f.hits", F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"])
    return found.select(
        "doc_id",
        "f.n_words",
        n_hit.alias("n_hit"),
        F.size("f.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "f.items"), 256).alias("items_sha256"),
        (F.size("f.hits") > 0).alias("contaminated"),
    )
