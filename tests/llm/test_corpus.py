"""Sharding, mixing, tokens, language, quality, benchmark search and licence notices."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import decontamination, language, licenses, mixing, quality, shards, tokens
from tests.llm.rows import SCHEMA, corpus, words

WORD = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rng = random.Random(3)
    texts = [words(rng, 30) for _ in range(1500)]
    rows = [(i, texts[i % 1400], None, None, 0, "s", "p", 0, "f") for i in range(1500)] + [(5000, None, None, None, 0, "s", "p", 0, "f")]
    found = shards.shard_documents(spark.createDataFrame(rows, SCHEMA), 4)
    assert set(found.columns) == {*SCHEMA.replace(",", "").split()[::2]} | {"slot"}
    found = found.toPandas()
    sizes = found.text.fillna("").str.len().add(1).groupby(found.shard).sum()
    assert len(found) == len(rows) and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert found.groupby("text").shard.nunique().max() == 1


def test_a_group_larger_than_a_shard_is_split(spark):
    rows = [(i, "the same text", None, None, 0, "s", "p", 0, "f") for i in range(400)]
    sizes = shards.shard_documents(spark.createDataFrame(rows, SCHEMA), 4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in sizes) == [100] * 4


def test_mix_meets_its_targets(spark, docs):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.choice([0, 5, 20, 400])), None, rng.choice(["a", "b", "c", None]), 0, "s", "p", 0, "f") for i in range(900)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(frame, [5, 2, 1], 1.5).toPandas()
    again = mixing.mix_sources(frame.repartition(5), [5, 2, 1], 1.5).toPandas()
    assert len(mixed) == 900 and mixed.copies.between(0, 2).all()
    assert mixed.set_index("id").copies.sort_index().equals(again.set_index("id").copies.sort_index())
    mixed["taken"], mixed["source"] = mixed["size"] * mixed.copies, mixed.source.fillna("~")
    sums = mixed.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert ((sums.taken - sums.target).abs() <= np.minimum(mixed["size"].max(), 0.02 * sums.target)).all()
    assert sums.target.sum() == pytest.approx(1.5 * sums["size"].sum()) and (sums.target <= 2 * sums["size"] + 1e-6).all()
    assert mixing.mix_sources(docs, [5, 2, 1], 1.5).count() == docs.count()
    assert mixing.take_mix(docs, [5, 2, 1], 1.5).columns == docs.columns


def test_source_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), ("d", 0)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes, [5, 2, 1], 1.5, 2).collect()}
    # a stops at 200 and d at 0; b and c share the other 2950 by 2 to 1, b up to 1966.7.
    assert found == pytest.approx({"a": 200, "b": 2950 * 2 / 3, "c": 2950 / 3, "d": 0})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers_own(name):
    file = Path(os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set"), name)
    tokenizer, encoder = Tokenizer.from_file(str(file)), tokens.WordEncoder(file.read_text(encoding="utf-8"))
    rng = random.Random(4)
    parts = ["İ", "BELEDİYESİ", ".", "'s", "'T", "ΑΣ", "É", "é", "½", "<|endoftext|>", "<|ENDOFTEXT|>", " ", " ", "\n", "\u0307", "12", "a", "The", "#", "漢字", "\x85", "\x1c"]
    for size in (0, 1, 7) * 300:
        texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(size)]
        ids, bounds = encoder.encode(pa.array([None, *texts], pa.string()))
        expected = [[], *(tokenizer.encode(t, add_special_tokens=False).ids for t in texts)]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected


def test_token_files_round_trip(spark, docs, scratch_dir):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(folder, "word_bpe_49k.json")
    tokens.write_tokens(docs, f"{scratch_dir}/ids", file, end_id=2)
    found = tokens.read_tokens(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    tokenizer, total = Tokenizer.from_file(file), 0
    ids = {}
    for doc, text, *_ in corpus():
        ids.setdefault(doc, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    for row in found:
        assert row.start == total and row.ids in ids[row.doc_id] and len(row.ids) == row.n_tokens
        total += row.n_tokens
    assert [r.doc_id for r in found] == sorted(i for i, *_ in corpus())
    some = tokens.read_tokens(spark, f"{scratch_dir}/ids", first=10, last=20).collect()
    assert {tuple(r) for r in map(lambda r: (r.doc_id, r.start), some)} == {(r.doc_id, r.start) for r in found if 10 <= r.doc_id <= 20}


def test_languages_are_told_apart_and_wordless_texts_go(spark):
    rng = random.Random(7)

    def made_up(syllables: list[str], n: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))

    kinds = {"one": ["ba", "ké", "ri", "tu"], "two": ["stra", "ub", "en", "ö"]}
    rows = [(i, made_up(kinds[k], 40), k) for i in range(100) for k in kinds]
    trees = language.train(spark.createDataFrame(rows, "id bigint, text string, lang string"))
    new = [(k, made_up(kinds[k], 8)) for k in kinds for _ in range(40)] + [("und", None), ("und", ""), ("und", "12 !?")]
    frame = spark.createDataFrame(new, "k string, text string")
    found = frame.select("k", language.identify(F.col("text"), trees).alias("f")).select("k", "f.lang", "f.score").collect()
    assert all(r.k == r.lang and 0 <= r.score <= 1 for r in found)
    assert language.drop_undecided(frame, trees).count() == 80
    # The code is complete: after any context the probabilities of all next bytes add up to one.
    assert np.allclose(np.exp2(-trees.bits.astype(float)).sum(1), 1, atol=1e-3)


def test_random_characters_have_no_language_and_unlabelled_texts_stay(spark):
    rng = random.Random(17)
    labelled = [(i, words(rng, 60), "one") for i in range(100)]
    trees = language.train(spark.createDataFrame(labelled, "id bigint, text string, lang string"))
    # Hex dumps and random letters, made up for this test.
    dumps = [" ".join("".join(rng.choices(kind, k=8)) for _ in range(20)) for kind in ("0123456789abcdef", "abcdefghijklmnopqrstuvwxyz") for _ in range(20)]
    clean = [words(rng, rng.choice([3, 10, 80])) for _ in range(60)]
    frame = spark.createDataFrame([(t,) for t in dumps + clean], "text string")
    assert {r.text for r in language.drop_undecided(frame, trees).collect()} == set(clean)
    raw = spark.createDataFrame([(1, "some words", None), (2, "été", None), (3, "12 !?", None), (4, None, None)], "id bigint, text string, lang string")
    assert {r.id for r in language.drop_undecided(raw, language.train(raw)).collect()} == {1, 2}


def test_quality_votes_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, 50) if i % 3 else " | ".join(words(rng, 30).split())) for i in range(300)] + [(999, None), (998, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 200)] + [(5, None), (7777, 1)], "doc_id bigint, quality int")
    model = quality.fit(docs, labels, "quality", dimensions=8)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)) and all(0 <= s <= 1 for s in scores.values())
    none = quality.fit(docs, labels.where("false"), "quality")
    assert docs.select(quality.quality(F.col("text"), none).alias("s")).agg(F.min("s")).first()[0] == 0.5


def test_benchmark_words_match_a_window_by_window_search(spark, docs, monkeypatch):
    texts = [t or "" for _, t, *_ in corpus()]
    items = [(1, texts[2][-150:]), (2, "ba ko"), (3, None), (4, " .. "), (5, texts[9] + " " + texts[9]), (6, "Más, AÑO"), (1, texts[16])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    find = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for item, text in items:
        found = find((text or "").encode().lower())
        for k in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[k : k + 10]), set()).add(str(item))
    expected = []
    for doc, text, *_ in corpus():
        found, hit, names = find((text or "").encode().lower()), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if tuple(found[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names |= windows[tuple(found[k : k + size])]
        expected.append((doc, len(found), len(hit), sorted(names)))
    for size in (decontamination.SLICE_BYTES, 300):  # the second makes several passes
        monkeypatch.setattr(decontamination, "SLICE_BYTES", size)
        rows = docs.select("doc_id", decontamination.benchmark_words(benchmark, F.col("text")).alias("f")).collect()
        found = [(r.doc_id, r.f.n_words, sum(h.last - h.first for h in r.f.hits), list(r.f["items"])) for r in rows]
        assert sorted(found) == sorted(expected)
    assert decontamination.drop_contaminated(docs, benchmark).count() == sum(not hit for _, _, hit, _ in expected)
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_benchmark_words_do_not_reach_into_the_next_text(spark):
    benchmark = spark.createDataFrame([("a", "ba ko ri tu")], "item_id string, text string")
    rows = [(1, "len ba ko"), (2, "ri tu mos"), (3, "ba"), (4, "ko ri tu"), (5, "ba ko ri tu")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [1, 2, 3, 4]


def test_licence_notices_are_found_exactly(spark):
    rng = random.Random(9)
    notices = spark.createDataFrame(list(licenses.NOTICES.items()), "license string, text string")
    rows, expected = [(0, None), (1, ""), (2, "under license")], set()
    for i, (name, text) in enumerate(licenses.NOTICES.items(), 10):
        rows += [(i, f"{words(rng, rng.randint(0, 90))}\n{text.upper()} {words(rng, 20)}"), (i + 100, words(rng, 50)), (i + 200, text[: len(text) // 2])]
        expected.add((i, name))
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id bigint, text string"), notices).collect()
    assert {(r.doc_id, r.license) for r in found} == expected and all(r.containment == 1 for r in found)


def test_usual_licence_wordings_and_full_texts_are_told_apart(spark):
    gnu = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    wordings = [
        ("This library is licensed under the MIT License, see below.", {"MIT"}),
        (gnu.format(":", "General Public License", ",", 3), {"GPL-3.0"}),
        (gnu.format(";", "General Public License", ";", 2), {"GPL-2.0"}),
        (gnu.format(":", "Lesser General Public License", ",", 3), {"LGPL-3.0"}),
        (gnu.format(":", "Affero General Public License", ",", 3), {"AGPL-3.0"}),
        ("All pictures: licensed under CC BY 4.0", {"CC-BY-4.0"}),
        ("Text is available under a CC BY-SA 4.0 licence.", {"CC-BY-SA-4.0"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("// SPDX-License-Identifier: EPL-2.0", {"EPL-2.0"}),
        ("He talked about the licence of the pub and the general public.", set()),
    ]
    folder = Path(licenses.__file__).parent / "license_texts"
    sentence = {"MIT": {"MIT (grant)"}, "BSD-2-Clause": {"BSD"}, "BSD-3-Clause": {"BSD"}}
    for path in sorted(folder.glob("*.txt")):
        wordings.append((f"Some words before. {path.read_text()} And some after.", {path.stem} | sentence.get(path.stem, set())))
    both = "\n".join((folder / f"{name}.txt").read_text() for name in ("BSD-2-Clause", "BSD-3-Clause"))
    wordings.append((both, {"BSD", "BSD-2-Clause", "BSD-3-Clause"}))
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(wordings)], "doc_id bigint, text string")
    found = {i: set() for i in range(len(wordings))}
    for row in licenses.find_notices(rows, licenses.known_notices(spark)).collect():
        found[row.doc_id].add(row.license)
    assert {i: (wordings[i][0][:60], names) for i, names in found.items() if names != wordings[i][1]} == {}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    notices = spark.createDataFrame(list(licenses.NOTICES.items()), "license string, text string")
    assert shards.shard_documents(empty, 4).count() == 0
    assert mixing.mix_sources(empty, [1], 1.5).count() == 0
    assert licenses.find_notices(empty, notices).count() == 0
    trees = language.train(empty.select("doc_id", "text", "lang"))
    assert language.drop_undecided(empty, trees).count() == 0


# Ordinary sentences in languages that the trees never saw, written for this test.
SENTENCES = [
    "Сегодня утром мы пошли на рынок и купили свежий хлеб.", "今日は天気がいいので、公園で本を読みました。", "ذهبنا اليوم إلى السوق واشترينا الخبز.",
    "Tänään kävimme torilla ja ostimme tuoretta leipää.", "Dzisiaj rano poszliśmy na targ i kupiliśmy świeży chleb.",
    "Sáng nay chúng tôi đi chợ và mua bánh mì tươi.", "This morning we went to the market and bought fresh bread.",
    "Bu sabah pazara gittik ve taze ekmek aldık.", "Σήμερα το πρωί πήγαμε στην αγορά.", "Ma reggel elmentünk a piacra, és friss kenyeret vettünk.",
]


def test_sentences_of_unknown_languages_stay_and_dumps_go(spark):
    rng = random.Random(6)
    learnt = [(i, words(rng, 40), rng.choice(["xx", "yy"])) for i in range(200)]
    dumps = [" ".join("".join(rng.choices("0123456789abcdef", k=32)) for _ in range(6)), "".join(rng.choices("bcdfghjklmnpqrstvwxzaeiou", k=400)), "½ ² ①", "12.5", None]
    for trees in (language.train(spark.createDataFrame(learnt, "id int, text string, lang string")), language.train(spark.createDataFrame([], "id int, text string, lang string"))):
        docs = spark.createDataFrame([(t,) for t in SENTENCES + dumps], "text string")
        assert {r.text for r in language.drop_undecided(docs, trees).collect()} == set(SENTENCES)


def test_numerals_have_no_language_and_items_without_id_hit(spark, docs):
    trees = language.train(spark.createDataFrame([(1, "ba ko ri", "xx")], "id int, text string, lang string"))
    found = spark.createDataFrame([("½ ²",), ("Ⅷ ① ba",)], "t string").select(language.identify(F.col("t"), trees).lang).collect()
    assert [r[0] for r in found] == ["und", "xx"]
    benchmark = spark.createDataFrame([(None, "one two three four five six seven eight nine ten")], "item_id string, text string")
    texts = spark.createDataFrame([("zero one two three four five six seven eight nine ten",), ("clean",)], "text string")
    assert [r.text for r in decontamination.drop_contaminated(texts, benchmark).collect()] == ["clean"]


def test_equal_texts_have_equal_features_in_any_batch(monkeypatch):
    rng = random.Random(9)
    texts = [words(rng, 30), "", "aaaa aaaa aaaa aaaa", None, "x", words(rng, 200)]
    together = quality.trigram_counts(pa.array(texts * 3))
    monkeypatch.setattr(quality, "PIECE", 100)
    cut = quality.trigram_counts(pa.array(texts))
    for k, text in enumerate(texts):
        alone = quality.trigram_counts(pa.array([text], pa.string()))[0]
        assert all(np.allclose(alone, row) for row in (together[k], together[k + 6], together[k + 12], cut[k]))
