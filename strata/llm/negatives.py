"""Hard negatives for contrastive training.

An anchor's positives are the rows of its own label that score highest with it;
its hard negatives are rows of other labels that score nearly as high. Scores
are exact integers: components are scaled and rounded down, and tiles of anchors
by tiles of candidates are multiplied by Strassen's scheme.

Anchors and candidates are dealt into blocks of bounded size by a hash of their
id. Every pair of blocks is one group of work with heaps of its own; Spark
merges the heaps of an anchor afterwards. Neither a frequent label nor a vector
with many copies makes any group larger.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import prepare, stored
from strata.session import ship_with_tasks

#: Vectors of a block, rows and columns of a tile, and the side at which tiles are no longer halved.
BLOCK, TILE, LEAF = 8192, 1024, 32
#: Scaled components beyond this could make sums that no 64-bit integer holds.
LARGEST = 1 << 24
NONE = np.iinfo(np.int64).min


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's seven half-size products.

    Odd sides are padded with zeros. Small tiles are multiplied directly, in
    doubles where these hold every partial sum exactly.
    """
    (rows, inner), columns = left.shape, right.shape[1]
    if min(rows, inner, columns) <= LEAF:
        most = inner * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
        return (left.astype(float) @ right.astype(float)).astype(np.int64) if most < 2**53 else left @ right
    if rows % 2 or inner % 2 or columns % 2:
        left = np.pad(left, ((0, rows % 2), (0, inner % 2)))
        right = np.pad(right, ((0, inner % 2), (0, columns % 2)))
    m, k, n = (side // 2 for side in (*left.shape, right.shape[1]))
    a, b, c, d = left[:m, :k], left[:m, k:], left[m:, :k], left[m:, k:]
    e, f, g, h = right[:k, :n], right[:k, n:], right[k:, :n], right[k:, n:]
    both, low, right_up, left_up = multiply(a + d, e + h), multiply(c + d, e), multiply(a, f - h), multiply(d, g - e)
    top = multiply(a + b, h)
    product = np.empty((2 * m, 2 * n), np.int64)
    product[:m, :n] = both + left_up - top + multiply(b - d, g + h)
    product[:m, n:] = right_up + top
    product[m:, :n] = low + left_up
    product[m:, n:] = both - low + right_up + multiply(c - a, e + f)
    return product[:rows, :columns]


class Heaps:
    """For each row the ``size`` highest scores within the row's window, ties by smaller id.

    Candidates must be offered in ascending order of id: an equal score that
    comes later loses.
    """

    def __init__(self, size: int, least: np.ndarray, most: np.ndarray):
        self.size, self.least, self.most = size, least, most
        self.scores = np.full((len(least), size), NONE)
        self.ids = np.zeros((len(least), size), np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray, fits) -> None:
        """Take over the best of new columns; ``fits(rows, columns)`` tells which pairs may count."""
        worst = self.scores[:, -1]
        floor = np.where(worst == NONE, self.least, worst + 1)
        rows, columns = np.nonzero((scores >= floor[:, None]) & (scores <= self.most[:, None]))
        allowed = fits(rows, columns)
        rows, columns = rows[allowed], columns[allowed]
        touched = np.unique(rows)
        owner = np.concatenate((np.repeat(touched, self.size), rows))
        score = np.concatenate((self.scores[touched].ravel(), scores[rows, columns]))
        found = np.concatenate((self.ids[touched].ravel(), ids[columns]))
        order = np.lexsort((found, -np.maximum(score, -np.iinfo(np.int64).max), owner))
        starts = np.searchsorted(owner[order], touched)
        best = order[starts[:, None] + np.arange(self.size)]
        self.scores[touched], self.ids[touched] = score[best], found[best]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _tiles(anchors: pa.Table, others: pa.Table):
    """Both sides' vectors as matrices of one width, and the other side's ids and labels, in order of id."""
    others = others.sort_by("id")
    width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (anchors, others))
    return _matrix(anchors["vector"], width), _matrix(others["vector"], width), others["id"].to_numpy(), others["label"].to_numpy()


def _columns(count: int):
    """Column ranges of growing width, so that heaps are well filled before they see many candidates."""
    low, width = 0, 32
    while low < count:
        yield low, min(low + width, count)
        low, width = low + width, min(2 * width, TILE)


def block_positives(anchors: pa.Table, others: pa.Table, size: int) -> pa.Table:
    """Each anchor's best rows of its own label within one block of candidates."""
    left, right, ids, labels = _tiles(anchors, others)
    own, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    out = []
    for label in np.unique(own_labels):
        mine, theirs = np.flatnonzero(own_labels == label), np.flatnonzero(labels == label)
        for top in range(0, len(mine), TILE):
            rows = mine[top : top + TILE]
            heaps = Heaps(size, np.full(len(rows), NONE + 1), np.full(len(rows), np.iinfo(np.int64).max))
            for low, high in _columns(len(theirs)):
                at = theirs[low:high]
                heaps.offer(multiply(left[rows], right[at].T), ids[at], lambda r, c: own[rows[r]] != ids[at[c]])
            row, place = np.nonzero(heaps.scores != NONE)
            out.append((own[rows[row]], heaps.ids[row, place], heaps.scores[row, place]))
    return _table(["anchor_id", "positive_id", "positive_score"], out)


def block_negatives(anchors: pa.Table, others: pa.Table, size: int, low_percent: int, high_percent: int) -> pa.Table:
    """The best rows of other labels in the window of each anchor and positive, within one block of candidates."""
    left, right, ids, labels = _tiles(anchors, others)
    own, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    positives = anchors["positives"].to_pylist()
    out = []
    for top in range(0, len(own), TILE):
        rows = np.arange(top, min(top + TILE, len(own)))
        windows = []
        for k in range(max((len(positives[r]) for r in rows), default=0)):
            having = np.array([r for r in rows if len(positives[r]) > k])
            score = np.array([positives[r][k]["positive_score"] for r in having], np.int64)
            # 100 * negative lies between both percentages of the positive: rounded up below, down above.
            windows.append((k, having, score, Heaps(size, -(-low_percent * score // 100), high_percent * score // 100)))
        for low, high in _columns(len(ids)):
            scores = multiply(left[rows], right[low:high].T)
            for _, having, _, heaps in windows:
                part = scores if len(having) == len(rows) else scores[having - top]
                heaps.offer(part, ids[low:high], lambda r, c, having=having: own_labels[having[r]] != labels[low + c])
        for k, having, score, heaps in windows:
            row, place = np.nonzero(heaps.scores != NONE)
            chosen = np.array([positives[r][k]["positive_id"] for r in having], np.int64)
            out.append((own[having[row]], chosen[row], score[row], heaps.ids[row, place], heaps.scores[row, place]))
    return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], out)


def _table(names: list[str], parts: list[tuple]) -> pa.Table:
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]) for k, name in enumerate(names)})


def _best(found: DataFrame, keys: list[str], kind: str, size: int) -> DataFrame:
    """The ``size`` highest scores of each key over all blocks, with their rank from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Hard negatives (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchor`` is a condition on ``vectors``. Each anchor has up to ``positives``
    other rows of its label; for each of them, up to ``negatives`` rows of other
    labels follow whose score lies between the two percentages of the positive's.
    Higher scores come first, then smaller ids.

    Rows take no part if the id, the label, the vector or a component is NULL, if
    a component is not finite, or if its size after scaling exceeds ``LARGEST``. Of
    several rows with one id, the least (by label, then vector) counts. Shorter
    vectors count as padded with zeros. Without anchors, positives or fitting
    rows, nothing is returned for them.
    """
    prepare(vectors.sparkSession)
    ship_with_tasks(sys.modules[__name__])
    plain = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("raw"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    usable = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) <= LARGEST))
    whole = plain.where("id is not null and label is not null and raw is not null").where(usable)
    whole = whole.select("id", "label", F.transform("raw", lambda x: F.floor(x * scale).cast("int")).alias("vector"), "anchor")
    rows = stored(whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "vectors")

    sizes = rows.agg(F.count("*").alias("all"), F.count_if("anchor").alias("anchors")).first()
    blocks, anchor_blocks = (max(1, -(-n // BLOCK)) for n in (sizes["all"], sizes["anchors"]))

    def dealt(side: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Rows with their own block, once for each block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(count)).alias(own)
        return side.select("*", block, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other))

    candidates = dealt(rows.drop("anchor"), "block", blocks, "anchor_block", anchor_blocks)
    anchors = rows.where("anchor").drop("anchor")

    def over_blocks(side: DataFrame, work, schema: str) -> DataFrame:
        pairs = dealt(side, "anchor_block", anchor_blocks, "block", blocks).groupBy("anchor_block", "block")
        return pairs.cogroup(candidates.groupBy("anchor_block", "block")).applyInArrow(work, schema)

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint"
    near = over_blocks(anchors, lambda a, b: block_positives(a, b, positives), schema)
    near = _best(near, ["anchor_id"], "positive", positives)
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = stored(anchors.join(lists, "id"), "anchors")
    hard = over_blocks(
        known, lambda a, b: block_negatives(a, b, negatives, low_percent, high_percent), f"{schema}, negative_id bigint, negative_score bigint"
    )
    ranked = _best(hard, ["anchor_id", "positive_id"], "negative", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
