"""Document fingerprints by invertible Bloom lookup sketches.

A text is a set of passage digests: lines, cut further after words that a hash
picks, so that an edit changes the passages it touches and no others. A sketch
adds every digest to three of its cells (number, sum of digests, sum of their
checks). Subtracting the sketches of two versions cancels what they share.
Peeling then recovers the differing digests: a cell with one digest left gives
it up, it is taken out of its other cells, and so on. When cells remain, both
texts are sketched again with more cells.

The stored fingerprint is the smallest sketch. The likeness of two texts is the
share of their passages that both have.
"""

from __future__ import annotations

import hashlib
import sys
from base64 import b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import texts as text_arrays
from strata.llm.ranges import part_of
from strata.llm.storage import prepare
from strata.session import ship_with_tasks
from strata.sources.files import read_table

#: Cells of the smallest sketch (three tables of eight), growth when peeling fails, cells peeled at once.
CELLS, GROWTH, AT_ONCE = 24, 4, 1 << 20
PIECE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Most bytes of a passage; random odd weights of positions in it and random values of bytes.
LONGEST = 64
WEIGHTS = np.random.default_rng(2).integers(0, 1 << 63, LONGEST, np.uint64) * np.uint64(2) + np.uint64(1)
VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    x = (values ^ np.uint64(salt * 0x1000193 + 1)) * MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all passages, grouped by text, and the n + 1 offsets between texts.

    A passage that a text repeats counts anew each time, by its number.
    """
    data, bounds = text_arrays.text_bytes(texts)
    ends = np.flatnonzero(SPACES[data])
    first = bounds[np.searchsorted(bounds, ends, "right") - 1]
    tail = np.zeros(len(ends), np.uint32)
    for back in range(1, 5):
        tail = (tail << np.uint32(8)) | np.where(ends - back >= first, data[ends - back], 0)
    cut = (data[ends] == 10) | ((tail * np.uint32(2654435761)) >> np.uint32(30) == 0)
    starts = np.unique(np.concatenate((bounds[:-1], ends[cut] + 1)))
    starts = starts[starts < len(data)]
    more = (np.diff(np.append(starts, len(data))) - 1) // LONGEST
    starts = np.repeat(starts, more + 1)
    starts += LONGEST * (np.arange(len(starts)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1))
    digests = np.zeros(len(starts), np.uint64)
    for low, high, numbers, firsts in text_arrays.pieces(np.append(starts, len(data)), PIECE):
        offset = np.arange(low, high) - np.repeat(starts[numbers], np.diff(np.append(firsts, high - low)))
        digests[numbers] += np.add.reduceat(VALUES[data[low:high]] * WEIGHTS[offset], firsts)
    owner = np.searchsorted(bounds, starts, "right") - 1
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    new = np.ones(len(digests), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])
    run = np.flatnonzero(new)
    number = np.arange(len(digests)) - run[np.cumsum(new) - 1] if len(run) else np.zeros(0, np.int64)
    return mixed(digests + number.astype(np.uint64) * MIX, 1), np.searchsorted(owner, np.arange(len(texts) + 1))


class Sketches:
    """Sketches of several texts with ``cells`` cells each; the difference of two is one as well."""

    def __init__(self, texts: int, cells: int):
        self.texts, self.cells = texts, cells
        self.count = np.zeros(texts * cells, np.int64)
        self.digest = np.zeros(texts * cells, np.uint64)
        self.check = np.zeros(texts * cells, np.uint64)

    def add(self, owner: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Add digests to the sketches of their owners, or take them out where ``sign`` is -1."""
        third = self.cells // 3
        sign = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        factor = sign.astype(np.uint64)
        signed, checks = digests * factor, mixed(digests, 9) * factor
        for table in range(3):
            cell = owner * self.cells + table * third + (mixed(digests, 2 + table) % np.uint64(third)).astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.add.at(self.digest, cell, signed)
            np.add.at(self.check, cell, checks)

    def minus(self, other: Sketches) -> Sketches:
        out = Sketches(self.texts, self.cells)
        out.count, out.digest, out.check = self.count - other.count, self.digest - other.digest, self.check - other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owners, digests and signs of what could be recovered, and which sketches are empty now."""
        owners, digests, signs = [], [], []
        look = np.flatnonzero(np.abs(self.count) == 1)
        while len(look):
            sign = self.count[look]
            digest = self.digest[look] * sign.astype(np.uint64)
            pure = (np.abs(sign) == 1) & (self.check[look] * sign.astype(np.uint64) == mixed(digest, 9))
            owner, digest, sign = look[pure] // self.cells, digest[pure], sign[pure]
            order = np.lexsort((digest, owner))
            owner, digest, sign = owner[order], digest[order], sign[order]
            once = np.ones(len(owner), bool)
            once[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
            owner, digest, sign = owner[once], digest[once], sign[once]
            if not len(owner):
                break
            self.add(owner, digest, -sign)
            owners.append(owner), digests.append(digest), signs.append(sign)
            look = np.flatnonzero(np.abs(self.count) == 1)
        left = ((self.count != 0) | (self.digest != 0)).reshape(self.texts, self.cells).any(1)
        empty = np.zeros(0, np.int64)
        return np.concatenate([empty, *owners]), np.concatenate([empty.astype(np.uint64), *digests]), np.concatenate([empty, *signs]), ~left

    def strings(self) -> list[str]:
        """Each sketch as text: per cell 2 bytes of count, 8 of digests and 4 of checks, base64."""
        cells = np.empty(len(self.count), [("n", "<u2"), ("digest", "<u8"), ("check", "<u4")])
        cells["n"], cells["digest"], cells["check"] = self.count & 0xFFFF, self.digest, self.check & np.uint64(0xFFFFFFFF)
        data, size = cells.tobytes(), self.cells * cells.itemsize
        return [b64encode(data[at : at + size]).decode() for at in range(0, len(data), size)]


def sketch(found: tuple[np.ndarray, np.ndarray], which: np.ndarray, cells: int) -> Sketches:
    """Sketches of the texts numbered ``which``."""
    digests, bounds = found
    sizes = bounds[which + 1] - bounds[which]
    owner = np.repeat(np.arange(len(which)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(bounds[which], sizes)
    out = Sketches(len(which), cells)
    out.add(owner, digests[place])
    return out


def differences(left: tuple, right: tuple, left_at: np.ndarray, right_at: np.ndarray) -> np.ndarray:
    """How many passages differ between text ``left_at[i]`` and text ``right_at[i]``, by peeling."""
    out, cells = np.zeros(len(left_at), np.int64), CELLS
    sizes = [(x[1][at + 1] - x[1][at]) for x, at in ((left, left_at), (right, right_at))]
    todo = np.arange(len(left_at))
    while len(todo):
        # Two sketches whose sizes differ by more than the cells can't be peeled at this size.
        fits = np.abs(sizes[0][todo] - sizes[1][todo]) < cells
        failed = [todo[~fits]]
        ready = todo[fits]
        step = max(1, AT_ONCE // cells)
        for at in range(0, len(ready), step):
            some = ready[at : at + step]
            difference = sketch(left, left_at[some], cells).minus(sketch(right, right_at[some], cells))
            owner, _, _, done = difference.peel()
            out[some] = np.bincount(owner, minlength=len(some))
            failed.append(some[~done])
        todo, cells = np.sort(np.concatenate(failed)), cells * GROWTH
    return out


def likeness(differing: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of common passages among those of two texts; 1 when neither has any."""
    return 1 - differing / np.maximum(left + right, 1)


def _versions(batches):
    """Rows about each document from rows (id, part, guest, text) in which its successor follows it."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if pending is None else [pending, batch]).combine_chunks()
        pending = table.slice(len(table) - 1).combine_chunks().to_batches()[0] if len(table) else pending
        own = np.flatnonzero(~table["guest"].to_numpy()[:-1])
        if not len(own):
            continue
        texts = [t or "" for t in table["text"].to_pylist()]
        edited = []
        for i in own.tolist():
            text, end = texts[i], len(texts[i]) // 3
            edited.append(text[: len(text) - end] + texts[i + 1][:end])
        before, after = passages(pa.array(texts, pa.large_string())), passages(pa.array(edited, pa.large_string()))
        sizes, new_sizes, each = np.diff(before[1]), np.diff(after[1]), np.arange(len(own))
        yield pa.record_batch(
            {
                "doc_id": table["doc_id"].combine_chunks().take(pa.array(own)),
                "n_chars": pa.array([len(texts[i]) for i in own.tolist()], pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                "fingerprint": sketch(before, own, CELLS).strings(),
                "edited_fingerprint": sketch(after, each, CELLS).strings(),
                "near_edited": likeness(differences(before, after, own, each), sizes[own], new_sizes),
                "near_next": likeness(differences(before, before, own, own + 1), sizes[own], sizes[own + 1]),
            }
        )


def with_successors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (doc_id, part, guest, text) in descending order of the id within parts.

    Each part ends with a copy of the next part's first documents, marked as
    guests; the last part ends with the first's. So every document is followed by
    its successor, though the texts move only once and no task sees them all.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    bounds = [F.lit(int(x)).cast("bigint") for x in sorted(set(cuts))]
    part = F.lit(len(bounds)) - part_of(order, bounds)
    firsts = sorted(rows.groupBy(part.alias("part")).agg(F.max(order).alias("first")).collect())
    if not firsts:
        return rows.select("doc_id", F.lit(0).alias("part"), F.lit(False).alias("guest"), "text")
    guests = {first: before for (before, _), (_, first) in zip([firsts[-1], *firsts[:-1]], firsts, strict=True)}
    host = F.element_at(F.create_map(*[F.lit(x) for pair in guests.items() for x in pair]), order)
    own = rows.select("doc_id", part.alias("part"), F.lit(False).alias("guest"), "text")
    visiting = rows.where(order.isin(list(guests))).select("doc_id", host.alias("part"), F.lit(True).alias("guest"), "text")
    placed = own.union(visiting).repartitionById(len(bounds) + 1, F.col("part"))
    return placed.sortWithinPartitions("guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of its edited version, and how alike they are.

    The edited version has its last third replaced by the start of the document
    with the next smaller id. NULL texts are empty; a NULL id comes last; rows
    with one id follow each other in the order of a hash of their text.
    """
    ship_with_tasks(sys.modules[__name__], text_arrays)
    columns = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_successors(docs, id_col, text_col).mapInArrow(_versions, columns)


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch fingerprints of all documents, compared with an edited version and with the next document."""
    prepare(spark)
    return compare_versions(read_table(spark, tables_dir, "documents"))
