"""Operators that set documents against each other or learn from them."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pacehouse.llm import (class_model, decontamination, near_duplicates, packing, sharding,
                           tokens, toxicity)

VOCABULARY = "word_bpe_49k.json"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)],
                                 "doc_id long, text string, class_id string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_shards_have_equal_bytes_and_gapless_slots(spark, medium_dir):
    # A third of the rows share one key.
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 997 + 1).alias("size"),
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key"))
    found = sharding.shard_by_size(docs, 7, "key", "doc_id", range_rows=1000).toPandas()
    assert sorted(found["doc_id"]) == list(range(30_000))
    shares = found.groupby("shard")["size"].sum()
    assert list(shares.index) == list(range(7)) and shares.max() - shares.min() <= 2 * 997
    for _, rows in found.groupby("shard"):
        assert sorted(rows["slot"]) == list(range(len(rows)))
    assert found[found["key"] != -1].groupby("key")["shard"].nunique().median() == 1


def test_only_hot_keys_and_those_at_borders_are_divided(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit(10).alias("size"),
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 2000).alias("key"))
    found = sharding.shard_by_size(docs, 7, "key", "doc_id", range_rows=1000).toPandas()
    spread = found[found["key"] != -1].groupby("key")["shard"].nunique()
    assert (spread > 1).sum() <= 6 and spread.max() == 2


def test_shards_of_few_or_no_rows(spark):
    rows = spark.createDataFrame([(1, 5, None), (1, 5, None)], "doc_id long, size long, key long")
    assert sharding.shard_by_size(rows, 4, "key", "doc_id").count() == 2
    assert sharding.shard_by_size(rows.limit(0), 4, "key", "doc_id").count() == 0


def test_packing_holds_every_token_once(spark):
    path = tokens.vocabulary_path(VOCABULARY)
    texts = [None, "", "a b", "a b", " ".join(words(1, 3000)), *(" ".join(words(n, n)) for n in range(80))]
    found = packing.pack_documents(documents(spark, texts), path, capacity=200).toPandas()
    library = Tokenizer.from_file(path)
    for key, rows in found.groupby("doc_id"):
        ids = library.encode(texts[key] or "", add_special_tokens=False).ids + [1]
        rows = rows.sort_values("piece")
        assert list(rows["piece"]) == list(range(-(-len(ids) // 200)))
        for start, length, crc in zip(rows["start"], rows["length"], rows["ids_crc32"]):
            assert zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes()) == crc
        assert rows["length"].sum() == len(ids)
    for _, rows in found.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert list(rows["offset"]) == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= 200
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 200) + 1


def test_packing_in_groups_carries_repeated_rows(spark):
    pieces = spark.range(1000).select(F.lit(7).alias("name"), F.lit(3).cast("long").alias("length"))
    found = packing.pack(pieces, capacity=10, group_pieces=100)
    assert found.count() == 1000
    assert found.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 10").isEmpty()


def test_signatures_agree_as_often_as_multisets_overlap():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 1 << 63, 60).astype(np.uint64)
    a, b = rng.integers(0, 9, 60), rng.integers(0, 9, 60)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    one = near_duplicates.bag_minhash(elements[a > 0], a[a > 0], 4096)
    two = near_duplicates.bag_minhash(elements[b > 0], b[b > 0], 4096)
    assert abs((one == two).mean() - want) < 0.03


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, None, "", "", "short one", "short one", "Short one"]
    for family in range(6):
        base = words(family, 120)
        for edits in (0, 0, 1, 2, 3, 30):
            copy = list(base)
            for at in rng.sample(range(120), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if texts[a] is not None and texts[b] is not None and (
                    texts[a] == texts[b] or near_duplicates.similarity(texts[a], texts[b]) >= 0.8):
                old, new = classes[a], classes[b]
                classes = [min(old, new) if c in (old, new) else c for c in classes]
    docs = documents(spark, texts)
    found = near_duplicates.near_duplicate_classes(docs.union(docs.limit(20))).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(classes))
    assert len(found) == len(texts)
    kept = near_duplicates.one_of_each(docs.union(docs.limit(20)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(classes))
    assert kept.columns == docs.columns


@pytest.mark.parametrize("block", [2, 1000])
def test_every_similar_pair_of_a_bucket_is_linked(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    texts = [" ".join(words(seed, 100)) for seed in (1, 2, 3, 4, 5)]
    texts += [text + " more" for text in texts[2:]]
    members = spark.createDataFrame([(0, 0, n, 9 - n) for n in range(len(texts))],
                                    "band int, key long, id long, fame long")
    rows = documents(spark, texts).withColumnRenamed("doc_id", "id")
    links = near_duplicates.similar_links(members, rows, 0.8).collect()
    assert {frozenset(link) for link in links} == {frozenset(p) for p in ((2, 5), (3, 6), (4, 7))}


def test_large_family_just_below_the_threshold(spark):
    """Of 400 filled-in forms 0.78 similar, the few closer ones are linked, without all pairs."""
    rng = random.Random(11)
    base = words(21, 400)
    texts = []
    for n in range(400):
        # Every tenth text repeats the one before it but for one word.
        copy = texts[-1].split() if n % 10 == 9 else list(base)
        for at in rng.sample(range(20, 400, 40), 1 if n % 10 == 9 else 10):
            copy[at] = f"own{n}at{at}"
        texts.append(" ".join(copy))
    bags = [set(near_duplicates.bag_hashes(text).tolist()) for text in texts]
    alike = {(a, b) for b in range(400) for a in range(b)
             if len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b])}
    assert 40 <= len(alike) < 400
    assert np.median([len(bags[0] & bag) / len(bags[0] | bag) for bag in bags]) > 0.7

    rows = documents(spark, texts).select(F.col("doc_id").alias("id"), "text")
    apart = rows.select("id", F.col("id").alias("class"))
    links = near_duplicates.links_between_classes(apart, rows, 0.8).collect()
    assert {tuple(sorted(link)) for link in links} == alike

    held = spark.createDataFrame([(n, n, sorted(bag)) for n, bag in enumerate(bags)],
                                 "id long, class long, bag array<long>")
    places = near_duplicates.meeting_places(held, 0.8).groupBy("shingle").agg(
        (F.count_if("short") * F.count(F.lit(1))).alias("compared"))
    assert places.agg(F.sum("compared")).first()[0] < 400 * 400 / 10


def test_similar_texts_of_any_lengths_meet_at_a_rare_shingle(spark):
    rng = random.Random(3)
    bags = []
    for _ in range(60):
        bag = rng.sample(range(1000), rng.randint(1, 40))
        bags += [bag, bag[:max(1, round(len(bag) * rng.uniform(0.75, 1)))],
                 bag + rng.sample(range(1000, 2000), rng.randint(0, len(bag) // 3))]
    rows = [(n, n, bag) for n, bag in enumerate(bags)]
    meeting = {}
    for row in near_duplicates.meeting_places(
            spark.createDataFrame(rows, "id long, class long, bag array<long>"), 0.8).collect():
        meeting.setdefault(row["shingle"], []).append((row["id"], row["short"]))
    met = {frozenset((a, b)) for group in meeting.values()
           for a, short in group if short for b, _ in group if a != b}
    alike = {frozenset((a, b)) for b in range(len(bags)) for a in range(b)
             if len({*bags[a]} & {*bags[b]}) >= 0.8 * len({*bags[a]} | {*bags[b]})}
    assert len(alike) > 60 and alike <= met


def test_no_documents(spark, empty):
    items = spark.createDataFrame([(1, " ".join(words(1, 20)))], "item_id long, text string")
    assert near_duplicates.near_duplicate_classes(empty).isEmpty()
    assert decontamination.find_leaks(empty, items).isEmpty()
    assert packing.pack_documents(empty, tokens.vocabulary_path(VOCABULARY)).isEmpty()
    assert class_model.score_texts(empty, F.lit(True)).isEmpty()


def test_leaks_are_found_when_edited_and_clean_texts_left_alone(spark):
    items = [" ".join(words(n, 30)) for n in range(5)]
    edited = items[0].split()
    edited[4], edited[11], edited[20:22] = "changed", "words", []
    around = " ".join(words(99, 400))
    texts = [f"{around} {items[3]}. {around}", f"{around} {' '.join(edited)}", around, None, "",
             " ".join(items[1].split()[:5]) + " " + around, items[2].upper()]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (7, None), (8, "too short"), (0, items[0])], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 3), (1, 0), (6, 2)]
    place = next(r for r in found if r["doc_id"] == 0)
    assert (place["score"], place["first_word"], place["end_word"]) == (1.0, 400, 430)
    clean = decontamination.without_leaks(documents(spark, texts), benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 5]


def test_long_excerpts_of_long_items_are_copies():
    passage = words(4, 300)
    items = decontamination.Items([("passage", " ".join(passage))])
    items.choose_seeds(np.full(len(items.numbers), 1e-4))

    def found(copied):
        text = " ".join(words(5, 50) + passage[100:100 + copied] + words(6, 50))
        codes = items.encode(decontamination.plain_words(text))
        return [place[2:] for place in decontamination.passages(codes, items)]

    assert found(140) == [(50, 190)]
    assert found(20) == []


def test_short_items_and_scripts_without_blanks(spark):
    questions = ["Who wrote Hamlet?", "中国的首都是哪里？", "水の沸点は標準の気圧のもとで摂氏何度になりますか"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = documents(spark, [f"Quiz: {questions[0]} Nobody knows.", "Who wrote it? Hamlet?",
                             f"问题：{questions[1]}北京。", "中国的首都很大。", f"問題。{questions[2]}。"])
    found = decontamination.find_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["score"]) for r in found} == {
        (0, 0, 1.0), (2, 1, 1.0), (4, 2, 1.0)}


def test_common_words_and_phrases_are_no_leaks(spark):
    items = spark.createDataFrame(list(enumerate(["Yes", "Paris", "at home", "Who wrote Hamlet?"])),
                                  "item_id long, text string")
    texts = ["She said yes and went home.", "A trip to Paris in spring."]
    texts += [f"We stay at home on day {n} and read at home." for n in range(20)]
    docs = documents(spark, [*texts, "Quiz: who wrote Hamlet? Nobody knows."])
    assert [r["item_id"] for r in decontamination.find_leaks(docs, items).collect()] == [3]


def test_alignment_against_the_plain_recurrence():
    rng = np.random.default_rng(4)
    for _ in range(50):
        item, text = (rng.integers(0, 4, rng.integers(1, 12)) for _ in range(2))
        cells = np.zeros((len(item) + 1, len(text) + 1))
        for a, word in enumerate(item, 1):
            for b, other in enumerate(text, 1):
                cells[a, b] = max(0, cells[a - 1, b - 1] + (1 if word == other else -0.5),
                                  cells[a - 1, b] - 0.5, cells[a, b - 1] - 0.5)
        score, end = decontamination.align(item, text)
        assert score == cells.max() and cells[:, end].max() == score


def test_alignment_by_hand():
    item, text = np.array([1, 2, 3, 4]), np.array([9, 1, 2, 8, 3, 4, 9])
    assert decontamination.align(item, text) == (3.5, 6)
    assert decontamination.align(item, np.array([9, 9])) == (0.0, 0)


def test_class_model_beats_word_counts_on_held_out_texts(spark, medium_dir):
    found = class_model.document_scores(spark, medium_dir).toPandas()
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).toPandas()
    held = found[found["held_out"]]
    assert sorted(found["doc_id"]) == sorted(docs["doc_id"])
    assert held["score"].sum() > held["base_score"].sum()

    counts, tokens_of = {}, {}
    for key, text in zip(docs["doc_id"], docs["text"]):
        tokens_of[key] = (text or "").encode().lower().split() + [None]
        if zlib.crc32(str(key).encode()) % 10:
            for word in tokens_of[key]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    assert set(found["train_tokens"]) == {total}
    for row in found.itertuples():
        seen = np.array([counts.get(w, 0) for w in tokens_of[row.doc_id]])
        want = np.log10((seen + 0.1) / (total + 0.1 * (len(counts) + 1))).sum()
        assert (row.n_tokens, row.n_known) == (len(seen), (seen > 0).sum())
        assert abs(row.base_score - want) < 1e-6 * max(1, abs(want))


def test_very_long_words_count_like_any_other(spark):
    texts = ["a b " + "x" * 5000, "x" * 5000 + " A", None]
    found = class_model.score_texts(documents(spark, texts), F.lit(True)).collect()
    counts, total, distinct = {"a": 2, "b": 1, "x" * 5000: 2, "end": 3}, 8, 4
    for row in found:
        tokens = [*(texts[row["doc_id"]] or "").lower().split(), "end"]
        expected = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert np.isclose(row["base_score"], expected) and np.isfinite(row["score"])
        assert row["n_tokens"] == row["n_known"] == len(tokens) and row["train_tokens"] == total
    assert len(found) == len(texts)


def test_class_scores_against_plain_counting(spark, monkeypatch):
    """Chances worked out word by word, from the classes that were found."""
    learnt = {}

    def cluster(encoded, lexicon, found=class_model.cluster):
        learnt["lexicon"], (learnt["member"], table) = lexicon, found(encoded, lexicon)
        return learnt["member"], table

    monkeypatch.setattr(class_model, "cluster", cluster)
    monkeypatch.setattr(class_model, "LEAST_USES", 4)
    monkeypatch.setattr(class_model, "BLOCK_WORDS", 8)
    rng = random.Random(8)
    nouns, verbs = words(1, 30), words(2, 30)
    texts = [" ".join(w for _ in range(rng.randint(1, 9)) for w in (rng.choice(nouns),
                                                                  rng.choice(verbs)))
             for _ in range(80)] + [None, "", "never seen words", "rare one"]
    training = F.col("doc_id") % 4 != 0
    found = class_model.score_texts(documents(spark, texts), training).collect()

    tokens = {n: ["", *(t or "").split(), ""] for n, t in enumerate(texts)}  # "" ends a text
    known = [tokens[n] for n in tokens if n % 4]
    counts = Counter(w for text in known for w in text[1:])
    codes = {"": 0} | {w.decode(): code for w, code in learnt["lexicon"].codes.items()}
    assert set(codes) - {""} == {w for w, n in counts.items() if n >= 4 and w}

    def unit(word):
        return codes.get(word, -1 - class_model.ending_of(word.encode()))

    def class_of(word):
        code = unit(word)
        return learnt["member"][code if code >= 0 else
                                len(learnt["member"]) - class_model.ENDING_UNITS - 1 - code]

    steps = Counter((class_of(a), class_of(b)) for text in known for a, b in zip(text, text[1:]))
    unit_counts, members = Counter(), Counter()
    for word, n in counts.items():
        unit_counts[unit(word)] += n
        members[unit(word)] += 1
    size = Counter()
    for code in {*codes.values(), *range(-class_model.ENDING_UNITS, 0)}:
        place = code if code >= 0 else len(learnt["member"]) - class_model.ENDING_UNITS - 1 - code
        size[learnt["member"][place]] += unit_counts[code] + 0.1
    total = sum(steps.values())

    def chance(word, before):
        one, other = class_of(before), class_of(word)
        alone = (sum(n for (_, c), n in steps.items() if c == other) + 0.1) / (
            total + 0.1 * class_model.CLASSES)
        leaving = sum(n for (c, _), n in steps.items() if c == one)
        step = 0.98 * (steps[one, other] + 0.1 * alone) / (leaving + 0.1) + 0.02 * alone
        code = unit(word)
        within = (unit_counts[code] + 0.1) / size[other]
        if code < 0:
            within *= (counts[word] + 0.1) / (unit_counts[code] + 0.1 * (members[code] + 1))
        return step * within

    for row in found:
        text = tokens[row["doc_id"]]
        want = sum(np.log10(chance(b, a)) for a, b in zip(text, text[1:]))
        assert np.isclose(row["score"], want)
    assert len(found) == len(texts)


def test_the_least_count_rises_until_the_words_fit(spark, monkeypatch):
    vocabulary = spark.range(1, 101).select(F.col("id").cast("string").alias("word"),
                                            F.col("id").alias("n"))
    assert class_model.least_uses(vocabulary) == 20
    monkeypatch.setattr(class_model, "MOST_HELD", 30)
    least = class_model.least_uses(vocabulary)
    assert 71 <= least <= 80  # at most 30 words, and fewer only by what one bar holds


def test_exchange_finds_words_that_stand_alike():
    # Units 1 to 4 are always followed by one of 5 to 8, and the other way round.
    pairs = np.zeros((9, 9))
    pairs[1:5, 5:9] = pairs[5:9, 1:5] = 10
    member = class_model.exchange_classes(pairs, classes=3)
    assert len(set(member[1:5])) == len(set(member[5:9])) == 1 and member[1] != member[5]


def test_toxicity_on_held_out_labels(spark, medium_dir):
    found = toxicity.document_toxicity(spark, medium_dir)
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    rows = found.join(labels, "doc_id").where("held_out and toxic is not null").toPandas()
    assert found.where("score not between 0 and 1").isEmpty()
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.95


def test_toxicity_learns_pairs_of_terms(spark):
    """Each word alone is harmless; only together are they toxic. All texts are made up."""
    rng = random.Random(6)
    filler, texts, labels = words(3, 40), [], []
    for n in range(600):
        text = rng.choices(filler, k=6) + [w for w in ("insultword", "groupword") if rng.random() < 0.5]
        texts.append(" ".join(text))
        labels.append((n, int({"insultword", "groupword"} <= set(text))))
    docs = documents(spark, texts)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    both, one, other = (model.score(t) for t in ("insultword groupword", "insultword", "groupword"))
    assert both > 0.7 > 0.3 > max(one, other)
    by_hand = model.intercept + sum(model.weights[model.places[t]] for t in model.places.keys()
                                    & toxicity.terms("insultword groupword"))
    known = [model.places[t] for t in model.places.keys() & toxicity.terms("insultword groupword")]
    by_hand += sum(model.factors[a] @ model.factors[b] for a in known for b in known if a < b)
    assert np.isclose(both, 1 / (1 + np.exp(-by_hand)))


def test_toxicity_with_labels_all_alike(spark):
    docs = documents(spark, ["a b c", None, ""]).withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(0, 0), (1, None), (9, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert {round(r["score"], 3) for r in toxicity.score_toxicity(docs, model).collect()} == {0.333}
