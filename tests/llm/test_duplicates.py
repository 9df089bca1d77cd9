"""Near duplicates, repeated passages and sketches against plain Python versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import xxhash

from strata.llm import repeats, simhash, sketches
from strata.llm.components import connected_components
from tests.llm.rows import SCHEMA, corpus


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def plain_fingerprint(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_duplicates_match_all_pairs(docs):
    ascii_docs = docs.where("text is null or text not like '% año %'")
    rows = [(i, plain_fingerprint(t or "")) for i, t, *_ in corpus() if " año " not in (t or "")]
    found = {(r.doc_id, r.fp & (1 << 64) - 1): r.component_id for r in simhash.near_duplicates(ascii_docs).collect()}
    numbers = range(len(rows))
    close = groups([(a, b) for a in numbers for b in numbers if a < b and (rows[a][1] ^ rows[b][1]).bit_count() <= 2], numbers)
    for k, (doc, fingerprint) in enumerate(rows):
        assert found[doc, fingerprint] == min(rows[j][0] for j in numbers if close[j] == close[k])


def test_crowded_blocks_link_the_same_groups(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-(1 << 62), 1 << 62, 3)
    fps = {int(b) ^ (1 << int(x)) ^ (1 << int(y)) ^ (1 << int(z)) for b in base for x, y, z in rng.integers(0, 40, (40, 3))}
    frame = spark.createDataFrame([(f,) for f in fps], "fp bigint")
    pairs = [(a, b) for a in fps for b in fps if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    expected = groups(pairs, fps)
    for crowded in (2, 64):
        links = [tuple(r) for r in simhash.close_fingerprints(frame, crowded=crowded).collect()]
        assert groups(links, fps) == expected


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    labels = {r.node: (r.level, r.root) for r in found}
    assert len(labels) == 251 and len({labels[i] for i in range(201)}) == 1
    assert len({labels[1000 + i] for i in range(50)}) == 1 and len(set(labels.values())) == 2


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert left == {r.component_id for r in simhash.near_duplicates(docs).collect()}


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    one, two, three, four = ("ba ko ri tu len", "mos ya pel dro hin sa", "qu qu sa hin tu", "len len ya ba dro")
    rows = [(1, one), (1, one), (2, one), (None, one), (2, two), (1, two), (5, two), (None, three), (None, three), (7, four)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, two), (None, three), (7, four)], key=str)
    crossed = [(1, one), (2, one), (0, two), (1, two)]  # id 1 is the smallest of one group only
    kept = simhash.keep_one_of_each(spark.createDataFrame(crossed, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect())) == [(0, two), (1, one)]


def plain_cut(rows, length):
    first = {}
    for doc, data in rows:
        for k in range(len(data) - length + 1):
            first[data[k : k + length]] = min(first.get(data[k : k + length], doc), doc)
    out = []
    for doc, data in rows:
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < doc:
                gone[k : k + length] = True
        runs = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        out.append((doc, len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out)


@pytest.mark.parametrize("length", [50, 32])
def test_repeated_passages_match_brute_force(docs, length):
    rows = [(i, (t or "").encode()) for i, t, *_ in corpus()]
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.cut_repeats(docs, length).collect()]
    assert sorted(found) == plain_cut(rows, length)


def test_sketches_recover_differences_and_edits(docs):
    rows = {r.doc_id: r for r in sketches.compare_versions(docs.dropDuplicates(["doc_id"])).collect()}
    texts = {i: t or "" for i, t, *_ in corpus()}
    order = sorted(texts, reverse=True)
    by_text = {}
    for doc, after in zip(order, order[1:] + order[:1], strict=True):
        text, end = texts[doc], len(texts[doc]) // 3
        edited = text[: len(text) - end] + texts[after][:end]
        row = rows[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        if len(text) > 900 and len(set(text)) > 5:
            assert row.near_edited > 0.5
        if edited == text:
            assert row.near_edited == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (simhash.near_duplicates, simhash.keep_one_of_each, repeats.cut_repeats, sketches.compare_versions):
        assert operator(empty).count() == 0
