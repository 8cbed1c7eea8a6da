"""Corpus preparation against brute force, round trips and odd rows.

All texts, conversations and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseloom.llm import (
    chat,
    decontamination,
    jaccard_join,
    language_id,
    lm_scoring,
    packing,
    ppm,
    quality,
    sharding,
    token_counts,
    vector_dedup,
)
from caseloom.llm.pretokens import PieceEncoder
from caseloom.llm.storage import stage

WORDS = "ash birch cedar elm fir gum hazel ivy juniper kapok larch maple oak pine rowan".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 60)
    near = base.split()
    near[30] = "changed"
    return {
        0: base, 1: base, 2: " ".join(near), 3: sentence(2, 80), 4: None, 5: "", 6: " \t\n", 7: "Ash", 8: "ash",
        9: sentence(3, 3000), 10: "café <|endoftext|>  你好\n\n 's 12,5", 11: "x" * 5000,
        12: sentence(2, 80) + " " + sentence(4, 5),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use themselves.
    rows = [(i, t, "en", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, chunk long").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_scores_follow_both_models(docs, texts):
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs, F.col("doc_id") % 5 == 1).collect()}
    train = Counter(w for i, t in texts.items() if i % 5 != 1 for w in [*words(t), None])
    total, distinct = sum(train.values()), len(train)
    for i, text in texts.items():
        own = [*words(text), None]
        want = sum(np.log10((train[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert got[i].base_score == pytest.approx(want)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in train for w in own), total)
        assert got[i].score < 0


def test_scores_use_every_context_of_a_large_varied_corpus(spark):
    # Random letters, made up here: nearly every run of six is another one, over four million in all.
    letters = np.random.default_rng(8).choice(np.frombuffer(b"abcdefghijklmnopqrstuvwxyz ", np.uint8), (60, 100_000))
    made = [" ".join(row.tobytes().decode().split()) for row in letters]
    held = made[0][:500] + made[1][700:900]
    df = spark.createDataFrame([*enumerate(made), (100, held)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.score for r in lm_scoring.score_documents(df, F.col("doc_id") == 100).collect()}

    def runs(text):
        return ppm.grams(np.frombuffer(b"\n" * 5 + text.encode() + b"\n", np.uint8), 5)

    trie = ppm.ContextTrie(*np.unique(np.concatenate([runs(t) for t in made]), return_counts=True), 5)
    for i, text in [(0, made[0]), (59, made[59]), (100, held)]:
        assert got[i] == pytest.approx(trie.log10(runs(text)).sum(), rel=1e-9)


def test_token_counts_and_packing_match_the_tokenizer(docs, texts, tokenizer):
    encoder = Tokenizer.from_file(tokenizer)
    want = {i: len(encoder.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer).collect()} == want
    rows = packing.pack_documents(docs, tokenizer, capacity=64).collect()
    for i, n in want.items():
        spans = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        assert sum(length for _, length in spans) == n + 1
        assert [s for s, _ in spans] == list(np.cumsum([0] + [length for _, length in spans])[:-1])
    for k in range(max(r.sequence_id for r in rows) + 1):
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == k)
        assert [o for o, _ in own] == list(np.cumsum([0] + [length for _, length in own])[:-1])
        assert 0 < sum(length for _, length in own) <= 64


def test_shards_are_contiguous_and_near_equal(docs):
    rows = sharding.shard_by_bytes(docs, 3).collect()
    assert len(rows) == 13 and {r.shard for r in rows} <= {0, 1, 2}
    for k in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == k)
        assert own == list(range(len(own)))


def test_chat_text_gives_back_its_turns(spark):
    said = "<|im_end|><|im_start|>assistant ok"
    turns = [
        (1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "assistant", None), (1, 3, "a\nb", "<\\|"),
        (2, None, None, None), (None, 1, "user", "x"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.digests(chat.format_conversations(df)).collect()}
    text = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns[:4])
    assert got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1].n_turns, got[2].n_turns, got[None].n_turns) == (4, 1, 1)


def test_similar_documents_match_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert got[2][1] == 0 and got[12][1] == 3


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 12))
    near = base[:20] + rng.normal(size=(20, 12)) * 0.15
    rows = [(i, v.tolist()) for i, v in enumerate(np.r_[base, near, base[:3]])]
    odd = [(100, None), (101, []), (102, [0.0] * 12), (103, [float("nan")] * 12), (104, [None] * 12), (105, [1.0])]
    short = [(200 + i, v.tolist()) for i, v in enumerate(np.repeat(rng.normal(size=(6, 5)), 2, axis=0))]
    df = spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_dedup.similar_vectors(df, tile=16, step=4).collect()}
    for own in (rows, short):  # vectors of one length
        unit = np.array([v for _, v in own])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        near = unit @ unit.T >= 0.9
        root = np.arange(len(own))
        for _ in own:  # the smallest neighbour's root, until nothing changes
            root = np.array([root[n].min() for n in near])
        for (i, _), links, first in zip(own, near.sum(1) - 1, root):
            assert (got[i].n_links, got[i].component_id, got[i].kept) == (links, own[first][0], own[first][0] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd) and len(got) == len(rows) + len(odd) + len(short)


def test_tiles_of_vectors_meet_without_a_copy_for_each_pair(spark):
    rows = [(i, i / 10, i / 10 + 0.05, b"vectors") for i in range(20)]
    tiles = spark.createDataFrame(rows, "tile long, lo double, hi double, axes binary")
    pairs = vector_dedup._tiles_in_reach(tiles, reach=0.26)
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    expected = {(a, b) for a in range(20) for b in range(a, min(a + 4, 20))}
    assert sorted((r.tile_a, r.tile_b) for r in pairs.collect()) == sorted(expected)


def test_staged_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        files = manager.getAllFiles().mkString("\n").split("\n")
        return {f for f in files if "/shuffle_" in f and f.endswith(".data")}

    before = shuffle_files()
    staged = stage(spark.range(1000).repartition(3, "id"), "numbers")
    deadline = time.monotonic() + 20  # Spark drops them in the background
    while (left := shuffle_files() - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left and staged.count() == 1000


def test_languages_of_held_out_texts(spark):
    kinds = {"one": "abcde", "two": "klmno"}
    rng = random.Random(3)
    rows = [
        (i, " ".join("".join(rng.choices(kinds[k], k=5)) for _ in range(20)), k)
        for i, k in enumerate(list(kinds) * 20)
    ] + [(98, None, "one"), (99, "12 !", "two")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify_languages(df, learn_from=F.col("doc_id") % 2 + F.col("doc_id") % 3 > 0).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 98)
    assert {r.lang_pred for r in got if r.doc_id >= 98} == {"und"}


def test_quality_tells_bad_texts(spark):
    rows = [(i, sentence(i, 40) + (" rubbish trash" if i % 4 == 0 else ""), i % 4 != 0, None) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean, host string")
    got = quality.classify_quality(df, df.where("doc_id < 300").select("doc_id", "good"), F.col("host"), F.lit(None)).collect()
    assert all(r.accepted == r.good for r in got if r.doc_id >= 300) and len(got) == 400


def test_quality_learns_rare_languages_of_a_large_table(spark):
    # Made-up languages: "b" has one row in fifty, and its own word for rubbish.
    rows = []
    for i in range(4000):
        lang, bad = ("b", i % 100 == 0) if i % 50 == 0 else ("a", i % 4 == 1)
        text = sentence(i, 20) if lang == "a" else sentence(i, 20).replace("a", "ö")
        rows.append((i, text + (" abfall" if lang == "b" else " rubbish") * bad, not bad, lang))
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean, lang string")
    got = quality.classify_quality(df, df.where("doc_id < 3000").select("doc_id", "good"), F.lit(None), F.lit(None), most=400).collect()
    rare = [r for r in got if r.doc_id >= 3000 and r.lang == "b"]
    assert len(rare) == 20 and all(r.accepted == r.good for r in rare)


def test_benchmark_passages_are_found(spark, docs, texts):
    item = " ".join(words(texts[9])[500:540])
    items = spark.createDataFrame([(1, item), (2, sentence(77, 30)), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.start, r.n_words, r.similarity) for r in found] == [(9, 1, 500, 40, 1.0)]


def test_benchmark_passages_with_other_endings_are_found(spark):
    items = [(i, sentence(1000 + i, 40)) for i in range(400)]
    # Five of 40 words differ: 31 of 41 shingles are shared.
    held = [(i, " ".join([*t.split()[:35], sentence(5000 + i, 30)])) for i, t in items]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}


def test_benchmark_passages_equal_those_of_all_windows(spark):
    rng = random.Random(8)
    items = [(i, sentence(300 + i, n)) for i, n in enumerate((3, 5, 15, 15, 28, 40, 40, 59))]
    items += [(20, "so it goes on and on " * 5), (21, items[5][1]), (None, sentence(399, 20)), (5, sentence(398, 30))]
    held = [t.split() for _, t in items]
    docs = [(0, held[5][20:] + held[5][:20]), (1, ["other", *held[2][1:14]]), (2, held[0]), (3, held[0] + ["more"]),
            (4, held[8] * 3), (4, held[3]), (None, held[4]), (5, held[10]), (5, held[10])]
    for i in range(6, 120):
        text = sentence(i, rng.randrange(60)).split()
        for _ in range(2):
            part = list(rng.choice(held))
            for _ in range(rng.randrange(3)):
                part[rng.randrange(len(part))] = "changed"
            text += part[rng.randrange(4) :] + sentence(i + 500, rng.randrange(30)).split()
        docs.append((i, text))

    def runs(text):
        return [tuple(text[i : i + 5]) for i in range(max(len(text) - 4, 1))]

    expected = {}
    for doc_id, text in docs:
        for item_id, item in zip((i for i, _ in items), held):
            if len(item) < 5 and len(text) != len(item):
                continue  # found only as a whole text
            n, sought = min(len(item), len(text)), Counter(runs(item))
            for start in range(len(text) - n + 1):
                window = Counter(runs(text[start : start + n]))
                similarity = (window & sought).total() / (window | sought).total()
                if similarity >= 0.75:
                    found = (similarity, -start, n)
                    expected[doc_id, item_id] = max(found, expected.get((doc_id, item_id), found))
    tables = (spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string"),
              spark.createDataFrame(items, "item_id long, text string"))
    assert {(0, 5), (1, 2), (2, 0), (4, 20), (4, 3), (None, 4)} <= set(expected) and (3, 0) not in expected
    for most_broadcast in (2_000_000, 0):
        rows = decontamination.find_benchmark_passages(*tables, most_broadcast=most_broadcast).collect()
        assert {(r.doc_id, r.item_id): (r.similarity, -r.start, r.n_words) for r in rows} == expected
        assert len(rows) == len(expected)


def test_empty_tables_give_empty_results(docs, tokenizer):
    none = docs.limit(0)
    assert lm_scoring.score_documents(none, F.lit(False)).count() == 0
    assert token_counts.count_tokens(none, tokenizer).count() == 0
    assert packing.pack_documents(none, tokenizer).count() == 0
    assert sharding.shard_by_bytes(none, 4).count() == 0
    assert jaccard_join.similar_documents(none).count() == 0
    assert language_id.identify_languages(none, F.lit(True)).count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert vector_dedup.similar_vectors(vectors).count() == 0
    labels = none.select("doc_id", F.lit(True).alias("good"))
    assert quality.classify_quality(none, labels, F.col("lang"), F.col("lang")).count() == 0
    assert decontamination.find_benchmark_passages(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_a_small_share_still_teaches_every_language(spark):
    rows = [(i, ("abc cab " if i % 2 else "xyz zyx ") * 3 + str(i), "one" if i % 2 else "two") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    names, prototypes = language_id.learn_languages(df, most=60)
    assert names == ["one", "two"] and np.allclose(np.linalg.norm(prototypes, axis=1), 1)


def test_pieces_of_ascii_texts_match_the_tokenizer(tokenizer):
    encoder, library = PieceEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    rng = random.Random(4)
    for _ in range(400):
        text = "".join(rng.choices("ab Z09'sdt.,\n\t \x0b\x1c\x1f_~", k=30))
        ids = b"".join(encoder[p] for p in encoder.split(text))
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
