"""Corpus operators against brute-force versions, exact round trips and held-out texts. All texts here are made up for the tests."""

import collections
import hashlib
import itertools
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from uptake.llm import chat, languages, leaks, nearcopies, pieces, quality, repeats, toxicity, vectors

DOCS = "doc_id long, text string, lang string, kept string, count long"


def words(seed, n, stems=("ba", "do", "ki", "lu", "me", "no", "pra", "sti", "vu", "zen")):
    rng = random.Random(seed)
    return ["".join(rng.choices(stems, k=rng.randint(1, 3))) for _ in range(n)]


def docs(spark, texts):
    """One document for each text, with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(k, text, None, "own", 1) for k, text in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "x", "é🎉 ▁ <|end|>", "long " * 3000]


def test_repeats_match_brute_force(spark):
    shared = " ".join(words(1, 40))
    texts = [*ODD, shared + " tail", "head " + shared, shared[30:], "ééé" * 40, "é" + "ééé" * 40, " ".join(words(2, 300)), shared, shared]
    length = 60
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs(spark, texts), length).collect()}
    assert len(found) == len(texts)
    for k, r in enumerate(raw):
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        assert bytes(found[k].kept) == bytes(b for b, g in zip(r, gone, strict=True) if not g)
        assert found[k].n_removed == sum(gone)
    for row in repeats.remove_repeats(docs(spark, texts), length, characters=True).collect():
        bytes(row.kept).decode()


def test_merge_of_runs_keeps_order_and_prefixes():
    rng = random.Random(3)
    runs = []
    for size in (7, 0, 1, 12, 5):
        strings = sorted(bytes(rng.choices(b"ab", k=rng.randint(1, 8))) for _ in range(size))
        runs.append((strings, [repeats._common(a, b, 0) for a, b in zip([b"", *strings], strings, strict=False)]))
    merged = [(runs[r][0][k], same) for r, k, same in repeats.merge_runs(runs)]
    assert [s for s, _ in merged] == sorted(s for strings, _ in runs for s in strings)
    assert [same for _, same in merged] == [repeats._common(a, b, 0) for a, b in zip([b"", *(s for s, _ in merged)], (s for s, _ in merged), strict=False)]


def test_merging_takes_little_more_memory_than_its_suffixes():
    """Neither all starts of strings nor hashes of all bytes are held at once."""
    rng = np.random.default_rng(3)
    # Made up for the test: every text stands there twice.
    texts = [bytes(rng.integers(97, 123, 10_000, dtype=np.uint8)).decode() for _ in range(150)] * 2
    owners = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([owners, pa.array(texts)], ["owner", "text"])
    keys = np.unique(np.concatenate([b.column(0).to_numpy() for b in repeats._beginnings(iter([batch]), 200)]))
    wanted = pa.array([keys] * len(texts), pa.list_(pa.int64()))
    runs = pa.Table.from_batches(list(repeats._runs(iter([batch.append_column("keys", wanted)]), 200, 1)))
    tracemalloc.start()
    try:
        spans = repeats._merge(runs, 200)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(spans["owner"].to_pylist()) == set(range(len(texts)))
    assert peak < 1500 * sum(map(len, runs["shared"]))


def test_near_copies(spark):
    base, other = words(4, 200), words(5, 200)
    changed = [*base[:100], "changed", *base[101:]]
    found = {r.doc_id: r for r in nearcopies.near_copy_groups(docs(spark, [*ODD, " ".join(base), " ".join(other), " ".join(changed), " ".join(base)])).collect()}
    n = len(ODD)
    assert [found[n + k].group_id for k in range(4)] == [n, n + 1, n, n]
    assert [k for k, r in found.items() if not r.kept] == [n + 2, n + 3] or {k for k, r in found.items() if not r.kept} == {n + 2, n + 3}


def test_texts_that_meet_no_other_are_not_shuffled(spark):
    texts = spark.range(20000).select((F.col("id") - 5000).alias("node"), F.col("id").cast("string").alias("text"))
    found = nearcopies.marked(texts, texts.where("node % 100 = 0").select("node"))
    assert found.where("node % 100 = 0").count() == 200 and found.count() < 210
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_near_copies_within_a_template(spark):
    template, texts = words(20, 401), []
    for k, places in enumerate(list(itertools.combinations(range(33), 2))[::2][:200]):
        # Pairs from one template, each with words of its own at two places: similar in pairs only.
        own = list(template)
        for place in places:
            own[4 + 12 * place : 12 + 12 * place] = [f"own{k}x{place}x{j}" for j in range(8)]
        texts += [" ".join(own), " ".join([*own[:400], f"end{k}"])]
    found = {r.doc_id: r.group_id for r in nearcopies.near_copy_groups(docs(spark, texts)).collect()}
    assert found == {k: k - k % 2 for k in range(400)}


def test_repeated_rows_keep_one_text(spark):
    text, other = words(9, 200), " ".join(words(10, 200))
    changed = " ".join([*text[:199], "changed"])
    text = " ".join(text)
    rows = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, other, 0), (2, changed, 0), (3, None, 0), (3, None, 0)], "doc_id long, text string, n_chars long")
    found = corpus_pipeline.cut_repeats(spark, corpus_pipeline.drop_near_copies(spark, rows, ""), "")
    assert sorted((r.doc_id, r.text) for r in found.where("text is not null").collect()) == [(1, text), (2, other)]
    assert found.count() == 3


def test_consistent_samples_estimate_similarity():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 48, 300, dtype=np.uint64)
    a, b = rng.random(300) + 0.5, rng.random(300) + 0.5
    equal = [nearcopies._samples(np.zeros(300, int), hashes, a, np.uint64(s), np.array([0])) == nearcopies._samples(np.zeros(300, int), hashes, b, np.uint64(s), np.array([0])) for s in rng.integers(1, 1 << 62, 2000)]
    assert abs(np.mean(equal) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_benchmark_leaks(spark):
    item, text = words(6, 30), words(7, 100)
    changed = [*item[:29], "changed"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))], "item_id long, text string")
    rows = leaks.benchmark_leaks(docs(spark, [*ODD, " ".join(text), " ".join(text[:50] + item + text[50:]), " ".join(changed), " ".join(item[:10])]), items).collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id, round(r.similarity, 3), r.first_word) for r in rows} == {(n + 1, 1, 1.0, 50), (n + 2, 1, round(25 / 27, 3), 0)}


def test_leaks_of_repeated_ids_and_without_shuffled_texts(spark):
    """An id on several texts is one document: where one text shares words with an item, the others are looked at too."""
    item = words(6, 30)
    held, shares = [*words(7, 5), *item], [*words(8, 3), *item[:5], *words(9, 40)]
    texts = spark.createDataFrame([(5, " ".join(held)), (5, " ".join(shares)), (5, None), (6, " ".join(held)), (6, " ".join(held)), (7, " ".join(shares)), (None, " ".join(held))], "doc_id long, text string")
    found = leaks.benchmark_leaks(texts, spark.createDataFrame([(1, " ".join(item)), (None, " ".join(item))], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(5, 1, 1.0, 3), (6, 1, 1.0, 5)]
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    shuffles = re.findall(r"^\(\d+\) Exchange\b.*\nInput.*", found._jdf.queryExecution().explainString(formatted), re.M)
    assert shuffles and not [s for s in shuffles if "text#" in s]


def test_all_leaks_at_the_least_similarity_are_found(spark):
    items = [words(1000 + k, 31) for k in range(400)]
    # 24 of 27 shingles are left on each side: a similarity of 24 / 30.
    changed = [" ".join([*item[:28], "one", "two", "three"]) for item in items]
    listed = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    rows = leaks.benchmark_leaks(docs(spark, changed), listed).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in rows} == {(k, k, 0.8) for k in range(400)}


def test_pieces_round_trip(spark):
    table = pieces.PieceTable.load(pieces.vocabulary_path())
    texts = [*ODD, " ".join(words(8, 500)), "  two  blanks\r\n", "▁▁"]
    encoded = pieces.encode_pieces(docs(spark, texts), table)
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, table).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_pieces_have_the_best_score(spark):
    table = pieces.PieceTable.load(pieces.vocabulary_path())
    spelled = {bytes(table.text[table.ends[k] : table.ends[k + 1]]): s for k, s in zip(table.ids, table.scores, strict=True)}
    for row in pieces.encode_pieces(docs(spark, ["unbelievable", "tokenisation", "aaaaaaa"]), table).join(docs(spark, ["unbelievable", "tokenisation", "aaaaaaa"]), "doc_id").collect():
        raw, best = b" " + row.text.encode(), [0.0]
        for end in range(1, len(raw) + 1):
            best.append(max(best[begin] + spelled[raw[begin:end]] for begin in range(end) if raw[begin:end] in spelled))
        score = dict(zip(table.ids, table.scores, strict=True))
        assert sum(score[k] for k in row.pieces) == pytest.approx(best[-1])


def test_pieces_resemble_the_vocabularys_own_encoding(spark):
    """A vocabulary of merges has no probabilities; those derived from ranks keep common words whole and need about as many pieces."""
    table = pieces.PieceTable.load(pieces.vocabulary_path())
    own = sentencepiece.SentencePieceProcessor(model_file=pieces.vocabulary_path())
    texts = ["the cat", "the people of the city have always been very friendly to visitors from other countries", "In the first half of the year there were few changes, but many more came after 1990."]
    found = {r.doc_id: r.pieces for r in pieces.encode_pieces(docs(spark, texts), table).collect()}
    assert found[0] == own.encode(texts[0]) and len(found[0]) == 2
    assert sum(map(len, found.values())) == pytest.approx(sum(len(own.encode(t)) for t in texts), abs=2)


def test_chat_windows_read_back(spark):
    rows = [(1, 0, "system", "be <|end|> nice <\\|x"), (1, 1, "user", "q" * 90), (1, 2, "assistant", "a<|b $1 \\1"), (1, 3, None, None), (1, 4, "assistant", "y🎉" * 40), (2, None, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, budget=60, history=20)
    assert windows.where("conv_id = 1").count() > 1
    for found in chat.conversation_digests(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == found.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found.n_turns == len(own) and found.loss_chars == len(learned)
        assert found.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 64))
    x = np.concatenate([c + 0.1 * rng.standard_normal((4, 64)) for c in centres] + [centres[:1], centres[:1]]).astype(np.float32)
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(x)] + [(900, None, 1), (901, [0.0] * 64, 1), (902, [math.nan] * 64, 1), (903, x[0].tolist(), None)]
    found = {r.vec_id: r for r in vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    assert len(found) == len(rows) and all(found[k].n_links == 0 for k in range(900, 904))
    assert sum(found[k].n_links for k in range(len(x))) >= 0.9 * (near.sum() - len(x))
    assert all(found[k].n_links <= near[k].sum() - 1 for k in range(len(x)))


def test_near_codes_are_found_once(spark):
    """Equal codes meet under every value they are listed by; their pairs must still be few and come from all of these."""
    rng = random.Random(3)
    bases = [rng.getrandbits(64) for _ in range(3)]
    held = [bases[0]] * 30 + [base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(14))}) for base in bases for _ in range(30)]
    rows = [(None if k % 20 == 19 else k % 2, k, code - (1 << 64) if code >> 63 else code) for k, code in enumerate(held)]

    def near(a, b):
        apart = held[a] ^ held[b]
        return apart.bit_count() <= vectors.RADIUS and any((apart >> 16 * k & 0xFFFF).bit_count() <= 2 for k in range(4))

    expected = [(a, b) for a, b in itertools.combinations(range(len(held)), 2) if rows[a][0] is not None and rows[a][0] == rows[b][0] and near(a, b)]
    found = vectors.near_codes(spark.createDataFrame(rows, "label int, node long, code long")).collect()
    assert sorted(map(tuple, found)) == expected


def test_vector_links_with_repeated_ids(spark):
    x = np.random.default_rng(2).standard_normal((60, 64))
    rows = [(k, (x[0] + shift).tolist(), 0) for k, shift in ((1, 0.0), (1, 0.001), (2, 0.002))] + [(100 + k, v.tolist(), 0) for k, v in enumerate(x[1:])]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).where("vec_id < 100").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]


def test_classifiers_on_held_out_texts(spark):
    latin, other = ("ba", "do", "ki", "lu"), ("xo", "qua", "wy", "zri")
    plain = [" ".join(words(k, 40)) for k in range(80)]
    rude = [" ".join([*words(k + 500, 40), "grumblefink", "snortwaddle"]) for k in range(40)]
    both = docs(spark, [*plain, *rude, *ODD])
    labels = spark.createDataFrame([(k, int(k >= 80)) for k in range(120) if k % 2], "doc_id long, toxic int")
    found = {r.doc_id: r.s for r in both.select("doc_id", toxicity.toxicity_score(toxicity.fit_toxicity(both, labels)).alias("s")).collect()}
    assert np.mean([(found[k] >= 0.7) == (k >= 80) for k in range(0, 120, 2)]) > 0.9 and found[120] < 0.5
    graded = {r.doc_id: r.t for r in both.select("doc_id", quality.quality_tails(quality.fit_quality(both, labels.withColumnRenamed("toxic", "grade"), 2)).alias("t")).collect()}
    assert np.mean([(graded[k][0] >= 0.5) == (k >= 80) for k in range(0, 120, 2)]) > 0.8
    spoken = spark.createDataFrame([(k, " ".join(words(k, 30, (latin, other)[k % 2])), "ab"[k % 2]) for k in range(60)], "doc_id long, text string, lang string")
    model = languages.fit_languages(spoken.where("doc_id < 40"))
    found = {r.doc_id: r.f for r in spoken.select("doc_id", languages.language(model).alias("f")).collect()}
    assert all(found[k].lang == "ab"[k % 2] for k in range(40, 60))
    assert [r.f.lang for r in docs(spark, [None, "", "12 ."]).select(languages.language(model).alias("f")).collect()] == ["und"] * 3


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert nearcopies.near_copy_groups(none).count() == 0
    assert leaks.benchmark_leaks(none, items).count() == 0
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert chat.conversation_digests(chat.chat_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert none.select(toxicity.toxicity_score(toxicity.fit_toxicity(none, labels))).count() == 0


def test_leak_recall_against_brute_force(spark):
    """Items with words changed, put into texts: nearly all windows with a similarity of 0.8 or more are found, and no others."""
    rng = random.Random(12)
    items, texts, want = {}, {}, set()
    for k in range(300):
        item = words(7000 + k, rng.randint(14, 60))
        changed = list(item)
        for at in rng.sample(range(len(item)), rng.choice((0, 1, 1, 2))):
            changed[at] = "changed"
        items[k], texts[k] = item, words(9000 + k, 20) + changed + words(9500 + k, 20)
        grams = [collections.Counter(zip(*(w[i:] for i in range(5)), strict=False)) for w in (item, changed)]
        if (grams[0] & grams[1]).total() / (grams[0] | grams[1]).total() >= 0.8:
            want.add((k, k))
    listed = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    rows = leaks.benchmark_leaks(docs(spark, [" ".join(w) for w in texts.values()]), listed).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert found <= want and len(found) >= 0.98 * len(want) > 100
