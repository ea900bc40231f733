"""Text operators on small tables with odd rows, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import re
import shutil
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from conftest import tables_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ridelog.llm import (
    exact_dedup, jobs, language, licenses, line_dedup, merge_dropout, near_join, nearest, packing, token_files,
    token_ids, toxicity,
)

WORDS = "river stone cloud amber quiet lantern meadow copper winter harbor violet thunder pocket saddle engine marble".split()
END = 2


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests."""
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, len(WORDS), words), rng.integers(0, 40, words)))


# Nulls, blanks, one word, other white space, repeated texts, near copies and a long text.
TEXTS = [
    None, "", "  \n", "word", "Word", "tab\tand\x0bfeed   gap", prose(1, 60), prose(1, 60), prose(1, 60) + " one more",
    prose(2, 9000), prose(2, 9000).upper(), prose(3, 4), "a<|endoftext|>b", "x<|startoftext|>y <|ENDOFTEXT|>", "under▁score \U0001F600 end ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, root int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def ids_of(name: str, text: str | None) -> list[int]:
    library = Tokenizer.from_file(jobs.tokenizer(name))
    return [*library.encode(text or "", add_special_tokens=False).ids, END]


def test_token_files_hold_every_document_in_order(spark, docs, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, jobs.tokenizer("word_bpe_49k.json"), END)
    found, start = token_files.read_token_files(spark, folder).orderBy("doc_id").collect(), 0
    assert len(found) == len(TEXTS)
    for row, text in zip(found, TEXTS):
        wanted = ids_of("word_bpe_49k.json", text)
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, wanted)
        start += len(wanted)
    assert [r["doc_id"] for r in token_files.read_token_files(spark, folder, [3, 9]).orderBy("doc_id").collect()] == [3, 9]


def test_later_tasks_know_the_words_of_earlier_ones(tmp_path, monkeypatch):
    file = str(tmp_path / "words.json")
    learned, learn = [], token_ids.TextEncoder._learn
    monkeypatch.setattr(token_ids.TextEncoder, "_learn", lambda self, pieces: learned.extend(pieces) or learn(self, pieces))
    rows = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["some words of a text"]})

    def task(name: str) -> list[int]:
        [(_, ids, _)] = token_ids.encoded_rows(iter([rows]), name, 2)
        return ids.tolist()

    for tokenizer in ("word_bpe_49k.json", "byte_bpe_50k.json"):  # a file that changes is read again
        shutil.copy(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), file)
        learned.clear()
        assert task(file) == ids_of(tokenizer, "some words of a text")
        assert len(learned) == 5
        assert task(file) == ids_of(tokenizer, "some words of a text")
        assert len(learned) == 5


def test_a_damaged_frame_is_noticed(tmp_path):
    path = tmp_path / "one.zst"
    with open(path, "wb") as out:
        writer = token_files.FrameWriter(out)
        writer.add(5, b"\1\0\0\0" * 50)
        writer.finish()
    with pa.OSFile(str(path)) as source:
        assert list(token_files.read_frames(source)) == [(5, 0, b"\1\0\0\0" * 50)]
    with pa.BufferReader(path.read_bytes()[:-4]) as source, pytest.raises(ValueError):
        list(token_files.read_frames(source))


def test_packed_pieces_fill_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), END, 64).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    for i, text in enumerate(TEXTS):
        assert [x for _, piece in sorted(texts[i].items()) for x in piece] == ids_of("byte_bpe_50k.json", text)
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 2


def test_exact_copies_keep_the_largest_id(docs):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    wanted = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.mark_copies(docs).collect()} == wanted
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    texts = list(TEXTS)
    for base in range(12):
        words = prose(50 + base, int(rng.integers(5, 200))).split()
        for _ in range(8):
            edited = [w if rng.random() > 0.02 else "edited" for w in words]
            texts.append(" ".join(edited))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_join.near_duplicates(rows).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_merge_dropout_is_lossless_and_seeded(docs):
    model = jobs.tokenizer("piece_bpe_32k.model")
    runs = []
    for seed in (1, 1, 2):
        rows = merge_dropout.decode_texts(merge_dropout.encode_texts(docs, model, 0.3, seed), model).collect()
        assert all(r["decoded"] == (r["text"] or "") for r in rows)
        runs.append({r["doc_id"]: bytes(r["ids"]) for r in rows})
    assert runs[0] == runs[1] != runs[2]


def test_every_occurrence_of_a_word_draws_its_own_merges():
    model = merge_dropout.MergeModel(jobs.tokenizer("piece_bpe_32k.model"))
    chunk, times, dropout = " information", 4000, 0.1
    merges = model.segment(chunk)[1]
    ids, offsets = model.encode(pa.array([chunk[1:]] * times), np.arange(times, dtype=np.uint64), dropout, 3)
    seen = [tuple(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
    assert len(set(seen)) > 10
    whole = sum(s == tuple(model.segment(chunk)[0]) for s in seen) / times
    assert whole >= (1 - dropout) ** merges - 0.03 and whole < 0.95
    long = "information" * 40
    ids, offsets = model.encode(pa.array([long] * 5), np.arange(5, dtype=np.uint64), dropout, 3)
    assert len({tuple(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])}) == 5


def test_every_way_to_segment_a_word_agrees():
    model = merge_dropout.MergeModel(jobs.tokenizer("piece_bpe_32k.model"))
    # Words made up for the test: letters of several scripts, signs spelled in bytes, a written blank sign, other white space.
    words = [" information", " 1234567", " ẞtraße", " 漢字かな", " \U00013000x", " a▁b", "\n\nline", " a\tb", " ", " <s>", " aaaaaaaaaaaa"]
    for word in words:
        for skips in ((), (0,), (1, 2), (0, 3, 4)):
            signs = ["▁" if c == " " else "\0▁" if c == "▁" else c for c in word]
            assert model._merge_short(list(signs), skips) == model._merge_long(list(signs), skips)
    called = []
    model._chunk, one = (lambda chunk, *skips: called.append(chunk) or one(chunk, *skips)), model._chunk
    found = model._undropped([w.encode() for w in words])
    assert [(np.frombuffer(ids, "<u4").tolist(), n) for ids, n in found] == [model.segment(w) for w in words]
    assert b" information" not in called  # new words are segmented together, not one by one


def test_licenses_are_found_inside_long_texts(spark):
    texts = [None, "", prose(7, 300) + " Released under the MIT License. " + prose(8, 300), prose(9, 900), "released under the mit"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = licenses.find_licenses(rows, licenses.notice_templates(spark)).collect()
    assert [(r["doc_id"], r["license"], r["contained"]) for r in found] == [(2, "MIT", 1.0)]


def test_standard_headers_name_their_license(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    wanted = {
        "GPL": header.format(""), "LGPL": header.format("Lesser "), "AGPL": header.format("Affero "),
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    rows = spark.createDataFrame([(i, f"{prose(40, 50)} {t} {prose(41, 50)}") for i, t in enumerate(wanted.values())], "doc_id bigint, text string")
    found = licenses.find_licenses(rows, licenses.notice_templates(spark)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == list(enumerate(wanted))


def test_lines_with_variable_fields_are_dropped(spark):
    names = ["anna", "boris", "chloe", "dmitri"]
    texts = [f"{prose(20 + i, 9)}\nvisitor number {i} was greeted by {n} at the gate\nshort line" for i, n in enumerate(names)] + [None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["text"], r["dropped"]) for r in line_dedup.drop_recurring_lines(rows).collect()}
    # the first document keeps what recurs
    assert found == {0: (texts[0], 0), **{i: (prose(20 + i, 9), 2) for i in range(1, 4)}, 4: ("", 0)}


def test_dated_boilerplate_is_dropped_and_copies_survive_once(spark):
    dated = [f"Posted on March {i}, 20{10 + i} at 1{i}:10 by the editor" for i in range(5)]
    texts = [f"{line}\n{prose(50 + i, 8)}" for i, line in enumerate(dated)] + ["a short text\nof two lines"] * 4
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(rows).collect()}
    assert found == {0: texts[0], **{i: prose(50 + i, 8) for i in range(1, 5)}, 5: texts[5], 6: "", 7: "", 8: ""}


def test_lines_recur_as_in_a_plain_count(spark):
    rng = np.random.default_rng(8)
    lines = ["Yes.", "}", "see you", "4 5 6", "All rights reserved.", *[prose(70 + i, 3) for i in range(25)]]
    texts = ["\n".join(lines[j] for j in rng.integers(0, len(lines), 4)) for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    holders = {line: [i for i, t in enumerate(texts) if line in t.split("\n")] for line in lines}
    by_hand = {
        i: "\n".join(x for x in t.split("\n") if len(holders[x]) < 6 or holders[x][0] == i) for i, t in enumerate(texts)
    }
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(rows, 6).collect()} == by_hand


def test_equal_lines_of_any_kind_are_dropped(spark):
    same = ["All rights reserved.", "版权所有不得转载", "1 2 3 4 5 6 7 8"]
    texts = ["\n".join([f"own {n}", "", *same, f"page {i}"]) for i, n in enumerate(["anna", "boris", "chloe"])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["text"], r["dropped"]) for r in line_dedup.drop_recurring_lines(rows).collect()}
    assert found == {0: (texts[0], 0), 1: ("own boris\n\npage 1", 3), 2: ("own chloe\n\npage 2", 3)}


def test_a_line_recurs_in_three_documents_of_a_large_corpus_too(spark):
    text = F.when(F.col("id") < 3, F.concat(F.lit("Read more\n"), F.col("id"))).otherwise(F.col("id").cast("string"))
    found = line_dedup.drop_recurring_lines(spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert [tuple(r) for r in found.where("doc_id < 3").orderBy("doc_id").collect()] == [(0, "Read more\n0", 0), (1, "1", 1), (2, "2", 1)]


def test_the_first_document_keeps_a_long_line_that_two_share(spark):
    passage = prose(30, 60)
    rows = spark.createDataFrame([(i, f"{prose(31 + i, 6)}\n{passage}") for i in (1, 2)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(rows).collect()}
    assert found == {1: f"{prose(32, 6)}\n{passage}", 2: prose(33, 6)}


def test_held_out_languages_and_toxicity(spark):
    tables = tables_dir("sf0.01")
    known = {r["doc_id"]: r["lang"] for r in jobs.documents(spark, tables).select("doc_id", "lang").collect()}
    held = [r for r in jobs.predicted_languages(spark, tables).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == known[r["doc_id"]] for r in held]) > 0.98
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in held)
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    scores = [(r["score"], toxic[r["doc_id"]]) for r in jobs.toxicity_scores(spark, tables).collect() if r["held_out"] and r["doc_id"] in toxic]
    right = [a > b for a, x in scores if x for b, y in scores if not y]
    assert np.mean(right) > 0.75


def test_no_text_is_toxic_when_labels_hold_one_class(spark, docs):
    for labels in ([], [(i, 0) for i in range(len(TEXTS))]):
        model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        scores = docs.select(toxicity.toxicity_of(docs, model, docs["text"]).alias("score")).collect()
        assert all(r["score"] < toxicity.THRESHOLD for r in scores)


def test_rare_toxic_labels_teach_in_a_large_table(spark):
    # Made-up texts: four of 400 hold the word that stands for a toxic one.
    texts = [prose(100 + i, 12) + (" grumblefrotz" if i % 100 == 7 else "") for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 100 == 7)) for i in range(400)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(rows, labels, most_documents=40)
    scores = model.scores(pa.array(texts))
    assert min(scores[7::100]) > max(np.delete(scores, np.arange(7, 400, 100)))


def test_texts_without_letters_have_no_language(spark, docs):
    profiles = language.learn_profiles(docs.selectExpr("doc_id", "text", "'xx' as lang"))
    assert profiles.nearest(None) == profiles.nearest("12 ?!") == profiles.nearest("\U0001F600 \U0001F680") == ("und", 0.0)
    assert profiles.nearest("\U00020000\U00020001")[0] == "xx"
    assert profiles.nearest("river stone")[0] == "xx"


def test_only_texts_in_learned_languages_are_kept(spark):
    # Made-up rows: a language that no document is labelled with, and random letters.
    odd = [(-1, "Это простой текст на языке, которого никто не учил."), (-2, "zxqj vkwq xzzq jjqx wvvk qqzj xkcd pqzt")]
    known = jobs.documents(spark, tables_dir("sf0.01")).select("doc_id", "text", "lang").where("lang is not null and length(text) > 100")
    rows = known.unionByName(spark.createDataFrame([(*r, None) for r in odd], "doc_id bigint, text string, lang string"))
    kept = corpus_pipeline.keep_known_languages(spark, rows, "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.999 * known.count()


def test_a_rare_language_is_learned_in_a_large_table(spark):
    common, rare = "the river and the stone were quiet", "река и камень были тихими в долине"
    rows = [(i, f"{common} {WORDS[i % 16]}", "en") for i in range(900)] + [(1000 + i, rare, "ru") for i in range(3)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), most_documents=50)
    assert profiles.languages == ("en", "ru") and profiles.nearest(rare)[0] == "ru"


def test_all_documents_stay_when_no_language_is_labelled(spark, docs):
    unlabelled = docs.selectExpr("*", "cast(null as string) as lang")
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == docs.count()


def test_isolated_vectors_among_copies_have_neighbours(spark):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([np.repeat(rng.normal(size=(30, 32)), 60, axis=0), rng.normal(size=(4, 32))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest.nearest_neighbours(table.where("vec_id >= 1790"), table, 20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {i: 20 for i in range(1790, 1804)}


def test_vectors_of_other_lengths_take_no_part(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 7)] + [(20, [1.0]), (40, [2.0]), (60, [3.0]), (80, None), (100, [float("nan"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest.nearest_neighbours(vectors.where("vec_id in (1, 20, 40, 60)"), vectors, 2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 6, 7.0), (1, 2, 5, 6.0)]


def test_nearest_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[10:40] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table.where("vec_id % 20 = 0"), table, 20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    exact, hits = vectors.astype(float), 0
    for i in range(0, 3000, 20):
        scores = exact @ exact[i]
        scores[i] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:20].tolist()) & set(found[i]))
    assert hits / (20 * 150) >= 0.9 and len(found) == 150
    assert found[20] == [i for i in range(10, 40) if i != 20][:20]


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    token_files.write_token_files(empty, str(tmp_path / "none"), jobs.tokenizer("word_bpe_49k.json"), END)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    for result in (
        packing.pack_documents(empty, jobs.tokenizer("byte_bpe_50k.json"), END), exact_dedup.mark_copies(empty),
        exact_dedup.drop_copies(empty), near_join.near_duplicates(empty), line_dedup.drop_recurring_lines(empty),
        licenses.find_licenses(empty, licenses.notice_templates(spark)),
    ):
        assert result.count() == 0
    assert language.learn_profiles(empty.selectExpr("*", "'xx' as lang")).nearest("text") == ("und", 0.0)
