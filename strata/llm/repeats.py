"""Repeated passages across documents, found in suffix order and cut out exactly.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Whether two such strings are equal is decided by a
suffix order that is built column by column: in every round each piece of text
adds the symbol before its current suffix, the old order is dealt out by this
symbol, which gives the Burrows-Wheeler order one symbol further left, and the
common prefix of neighbours is updated with it.

A whole corpus would need as many rounds as its longest document has bytes. So
only pieces that may be repeated are compared, and they are short. Every string
of ``length`` bytes names an anchor, the lowest-hashed ``ANCHOR`` bytes in it, and
equal strings name equal anchors. Anchors that occur once are dropped. Around
the others a piece holds all strings that name this anchor, and pieces meet by
anchor. Strings of one piece differ only in their start, so the number of rounds
depends on ``length`` alone.

Within a batch only the first copy of an anchor or piece travels, so a passage
that a third of the corpus shares does not gather in one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import texts as text_arrays
from strata.llm.storage import prepare, stored
from strata.session import ship_with_tasks
from strata.sources.files import read_table

ANCHOR = 24
#: Bytes searched for anchors at once; places in them take the low bits of a key.
PIECE, PLACE_BITS = 1 << 19, 20
ROUND_PIECES = 1 << 16
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
NO_ID = np.iinfo(np.int64).max


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from every place on; ``data`` ends with 32 spare bytes."""
    size = len(data) - 32
    words = np.empty(size + 16 + 8, np.uint64)
    for shift in range(8):
        part = words[shift::8]
        part[:] = np.frombuffer(data[shift:].tobytes()[: 8 * len(part)].ljust(8 * len(part), b"\0"), "<u8")
    h = words[:size] * FACTORS[0]
    h ^= h >> np.uint64(31)
    h = (h + words[8 : size + 8]) * FACTORS[1]
    h ^= h >> np.uint64(29)
    h = (h + words[16 : size + 16]) * FACTORS[2]
    return h ^ (h >> np.uint64(32))


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: their hash and place, and the first and last string start they serve."""
    reach = length - ANCHOR + 1
    ends = np.repeat(bounds[1:], np.diff(bounds)) if len(data) else np.zeros(0, np.int64)
    out = []
    for low in range(0, len(data), PIECE):
        high = min(low + PIECE, len(data))
        line = np.zeros(high - low + length + 32, np.uint8)
        seen = data[low : high + length]
        line[: len(seen)] = seen
        hashes = _anchor_hashes(line)
        keys = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            keys, width = np.minimum(keys[:-width], keys[width:]), 2 * width
        if reach > width:
            keys = np.minimum(keys[: width - reach], keys[reach - width :])
        starts = np.flatnonzero(np.arange(low, high) + length <= ends[low:high])
        if not len(starts):
            continue
        place = (keys[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1
        out.append((hashes[place[first]], place[first] + low, starts[first] + low, starts[last] + low))
    if not out:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _lists(group: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Columns as list arrays, one list for each run of equal (sorted) groups; and the runs' first rows."""
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(first, len(group)), pa.int32())
    return first, [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns]


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _versions_differ(hashes: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """Of rows in order of hash and version, those whose hash has more than one version."""
    if not len(hashes):
        return np.zeros(0, bool)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    last = np.append(first[1:], len(hashes)) - 1
    return np.repeat(versions[first] != versions[last], last - first + 1)


def _anchor_rows(batches, length: int, parts: int):
    """Anchors of (text, version) rows, packed by hash.

    Anchors that different texts of a batch share are known to be repeated. Two
    of them, from different texts, still tell the other batches.
    """
    for batch in batches:
        _, once = np.unique(batch.column(1).to_numpy(), return_index=True)
        texts, version = batch.column(0).take(pa.array(once)), batch.column(1).to_numpy()[once]
        data, bounds = text_arrays.text_bytes(texts)
        hashes, place, _, _ = anchors(data, bounds, length)
        owner = np.searchsorted(bounds, place, "right") - 1
        versions, place = version[owner], (place - bounds[owner]).astype(np.int32)
        order = np.lexsort((versions, hashes))
        hashes, versions, place = hashes[order], versions[order], place[order]
        shared = _versions_differ(hashes, versions)
        edge = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        edge |= np.append(edge[1:], True)[: len(hashes)]
        for known, rows in ((False, np.flatnonzero(~shared | edge)), (True, np.flatnonzero(shared))):
            part = ((versions if known else hashes)[rows].astype(np.uint64) % np.uint64(parts)).astype(np.int32)
            rows, part = rows[np.argsort(part, kind="stable")], np.sort(part)
            first, lists = _lists(part, hashes[rows].view(np.int64), versions[rows], place[rows])
            yield pa.record_batch([pa.array(part[first]), pa.array([known] * len(first), pa.bool_()), *lists], ["part", "known", "hash", "version", "place"])


def _packed(version: np.ndarray, columns: dict[str, np.ndarray], parts: int) -> pa.RecordBatch:
    """Rows of texts packed by the part that their text belongs to: one row for each part."""
    part = (version.astype(np.uint64) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    first, lists = _lists(part[order], version[order], *[c[order].astype(np.int32) for c in columns.values()])
    return pa.record_batch([pa.array(part[order][first]), *lists], ["part", "version", *columns])


def _by_version(batches, names: list[str]):
    """Packed rows of one part as one row for each text."""
    rows = [b for b in batches if b.num_rows]
    if rows:
        table = pa.Table.from_batches(rows)
        version = _flat(table, "version")
        order = np.argsort(version, kind="stable")
        first, lists = _lists(version[order], *[_flat(table, name)[order] for name in names])
        yield pa.record_batch([pa.array(version[order][first]), *lists], ["version", *names])


def _repeated_anchors(batches, parts: int):
    """Of packed anchors, the places of those that different texts have."""
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table, found = pa.Table.from_batches(rows), []
    for known in (True, False):
        some = table.filter(pc.equal(table["known"], known))
        if not len(some):
            continue
        hashes, version, place = (_flat(some, c) for c in ("hash", "version", "place"))
        if not known:
            order = np.lexsort((version, hashes))
            order = order[_versions_differ(hashes[order], version[order])]
            version, place = version[order], place[order]
        found.append((version, place))
    version, place = (np.concatenate(x) for x in zip(*found, strict=True))
    yield _packed(version, {"places": place}, parts)


def _pieces(data: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """The strings around each anchor as rows of equal width, the anchor always in the same column."""
    before = length - ANCHOR
    out = np.zeros((len(place), before + length), np.uint8)
    for at in range(0, len(place), ROUND_PIECES):
        some = slice(at, at + ROUND_PIECES)
        index = place[some, None] + np.arange(-before, length)
        inside = (index >= first[some, None]) & (index < last[some, None] + length)
        out[some] = np.where(inside, data[np.clip(index, 0, len(data) - 1)], 0)
    return out


def _piece_rows(batches, length: int, parts: int):
    """Pieces around repeated anchors of (doc, version, text, places) rows, packed by anchor.

    Of equal pieces in a batch the lowest document's travel; the others repeat
    that one whatever comes, so their strings are marked as removed at once.
    """
    before = length - ANCHOR
    for batch in batches:
        data, bounds = text_arrays.text_bytes(batch.column(2))
        hashes, place, first, last = anchors(data, bounds, length)
        lists = batch.column(3)
        sizes = np.diff(lists.offsets.to_numpy())
        marked = np.zeros(len(data) + 1, bool)
        marked[np.repeat(bounds[:-1], sizes) + lists.flatten().to_numpy(zero_copy_only=False)] = True
        keep = marked[place]
        hashes, place, first, last = hashes[keep], place[keep], first[keep], last[keep]
        owner = np.searchsorted(bounds, place, "right") - 1
        docs, versions = (batch.column(k).to_numpy()[owner] for k in (0, 1))
        rows = _pieces(data, place, first, last, length)
        order = np.lexsort((docs, hashes))
        # Equal neighbours of this order: same anchor, and the same bytes.
        text = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1]))).ravel() if len(rows) else np.zeros(0, "V1")
        lowest: dict[bytes, int] = {}
        copy = np.zeros(len(rows), bool)
        for i in order.tolist():
            copy[i] = lowest.setdefault(text[i].tobytes(), int(docs[i])) < docs[i]
        start = (first - bounds[owner]).astype(np.int32)
        count = (last - first + 1).astype(np.int32)
        column = (first - place + before).astype(np.int32)
        for done, some in ((False, np.flatnonzero(~copy)), (True, np.flatnonzero(copy))):
            part = (hashes[some] % np.uint64(parts)).astype(np.int32) if not done else owner[some].astype(np.int32) % parts
            some, part = some[np.argsort(part, kind="stable")], np.sort(part)
            at, packed = _lists(part, docs[some], versions[some], start[some], count[some], column[some])
            ends = np.append(at[1:], len(some)) if len(at) else at
            blobs = [b"" if done else rows[some[a:b]].tobytes() for a, b in zip(at.tolist(), ends.tolist(), strict=True)]
            yield pa.record_batch(
                [pa.array(part[at]), pa.array([done] * len(at), pa.bool_()), *packed, pa.array(blobs, pa.binary())],
                ["part", "done", "doc", "version", "start", "count", "column", "bytes"],
            )


def earlier_copies(rows: np.ndarray, docs: np.ndarray, column: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """For each piece (row of bytes) and string start (column), whether a smaller document has the same string.

    ``column`` and ``count`` tell which starts a piece stands for.
    """
    size, width = rows.shape
    starts = width - length + 1
    out = np.zeros((size, starts), bool)
    order, common = np.arange(size), np.zeros(size, np.uint8)
    for at in range(width - 1, -1, -1):
        symbols = rows[order, at]
        dealt = np.argsort(symbols, kind="stable")
        symbols, order = symbols[dealt], order[dealt]
        # Common prefix with the new neighbour: one more than the least one between their old places.
        low, high = dealt[:-1] + 1, dealt[1:] + 1
        span = high - low
        least = np.zeros(size, np.uint8)
        level, block = common, 1
        same = np.flatnonzero(symbols[1:] == symbols[:-1])
        while len(same):
            fits = span[same] < 2 * block
            now = same[fits]
            least[now + 1] = np.minimum(level[low[now]], level[high[now] - block]) + 1
            same = same[~fits]
            level, block = np.minimum(level[:-block], level[block:]) if len(level) > block else level, 2 * block
        common = np.minimum(least, length)
        if at >= starts:
            continue
        serves = (column[order] <= at) & (at < column[order] + count[order])
        runs = np.flatnonzero(np.append(True, common[1:] < length))
        lowest = np.minimum.reduceat(np.where(serves, docs[order], NO_ID), runs)
        lowest = np.repeat(lowest, np.diff(np.append(runs, size)))
        out[order, at] = serves & (lowest < docs[order])
    return out


def _removed_runs(batches, length: int, parts: int):
    """Byte runs [first, last) of each document that earlier documents have, from packed pieces."""
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table, found = pa.Table.from_batches(rows), []
    for done in (True, False):
        some = table.filter(pc.equal(table["done"], done))
        if not len(some):
            continue
        doc, version, start, count, column = (_flat(some, c) for c in ("doc", "version", "start", "count", "column"))
        if done:
            found.append((version, start, start + count - 1 + length))
            continue
        width = 2 * length - ANCHOR
        pieces = np.frombuffer(b"".join(some["bytes"].to_pylist()), np.uint8).reshape(-1, width)
        flags = np.zeros((len(pieces), width - length + 3), np.int8)
        flags[:, 1:-1] = earlier_copies(pieces, doc, column, count, length)
        change = np.diff(flags, axis=1)
        piece, first = np.nonzero(change == 1)
        _, last = np.nonzero(change == -1)
        base = start[piece] - column[piece]
        found.append((version[piece], base + first, base + last - 1 + length))
    version, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
    yield _packed(version, {"firsts": first, "lasts": last}, parts)


def _cut(batches, length: int):
    """What is left of (id, text, doc, lowest, firsts, lasts) rows, and what went."""
    for batch in batches:
        out = []
        for text, doc, lowest, firsts, lasts in zip(*(batch.column(k).to_pylist() for k in range(1, 6)), strict=True):
            data, runs = text.encode("utf-8", "replace"), []
            if doc > lowest and len(data) >= length:
                runs = [[0, len(data)]]
            else:
                for first, last in sorted(zip(firsts or (), lasts or (), strict=True)):
                    if runs and first <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], last)
                    else:
                        runs.append([first, last])
            edges = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(data), len(data) - len(kept), len(runs), kept))
        n_bytes, n_removed, n_spans, kept = zip(*out, strict=True) if out else ((), (), (), ())
        columns = [pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)]
        yield pa.record_batch([batch.column(0), *columns, pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the strings of ``length`` bytes that smaller documents have.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept`` (the remaining bytes; a cut may fall within a character). NULL texts
    are empty. A NULL id counts as the largest. Rows with one id do not repeat
    each other. A text that a smaller document has as a whole goes as a whole.
    """
    spark = docs.sparkSession
    prepare(spark)
    ship_with_tasks(sys.modules[__name__], text_arrays)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("version")
    )
    lowest = stored(rows.groupBy("version").agg(F.min("doc").alias("doc")), "lowest-copies")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def exchanged(packed: DataFrame) -> DataFrame:
        return packed.repartitionById(parts, F.col("part"))

    packed = rows.where(F.octet_length("text") >= length).select("text", "version").mapInArrow(
        lambda b: _anchor_rows(b, length, parts), "part int, known boolean, hash array<bigint>, version array<bigint>, place array<int>"
    )
    repeated = exchanged(packed).mapInArrow(lambda b: _repeated_anchors(b, parts), "part int, version array<bigint>, places array<int>")
    places = exchanged(repeated).mapInArrow(lambda b: _by_version(b, ["places"]), "version bigint, places array<int>")
    places = stored(places.join(lowest, "version"), "repeated-places")
    pieces = rows.join(places, ["version", "doc"]).select("doc", "version", "text", "places")
    pieces = pieces.mapInArrow(
        lambda b: _piece_rows(b, length, parts),
        "part int, done boolean, doc array<bigint>, version array<bigint>, start array<int>, count array<int>, column array<int>, bytes binary",
    )
    runs = exchanged(pieces).mapInArrow(
        lambda b: _removed_runs(b, length, parts), "part int, version array<bigint>, firsts array<int>, lasts array<int>"
    )
    runs = exchanged(runs).mapInArrow(lambda b: _by_version(b, ["firsts", "lasts"]), "version bigint, firsts array<int>, lasts array<int>")
    known = stored(lowest.withColumnRenamed("doc", "lowest").join(runs, "version", "left"), "removed-runs")
    joined = rows.join(known, "version").select("id", "text", "doc", "lowest", "firsts", "lasts")
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    cut = joined.mapInArrow(lambda b: _cut(b, length), f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return cut.withColumnRenamed("id", id_col)


def cut_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes that earlier documents have are cut out."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
