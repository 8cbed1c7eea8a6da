"""Tokenizer alignment, SentencePiece encoding and exact clustering against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from caseloom.llm import alignment, centroids, piece_merges

TEXTS = [
    None, "", " ", "  two  spaces ", "a\nb\r\n\tc", "Plain words, and again plain words.", "don't 12,5 naïve Größe 你好 한국",
    "<s> </s> <0x41> <|endoftext|>", "held back by ▁ this sign", "x" * 3000, " " * 500 + "end", "ab" * 900, "\0\x1f​ é",
    "Plain words, and again plain words.",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 5)]  # delivered twice
    return spark.createDataFrame(rows, "doc_id long, text string, pair string, batch long").repartition(3)


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_merge_rounds_give_the_librarys_ids(files):
    own, library = piece_merges.PieceModel(files[1]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    rng = random.Random(3)
    alphabets = ["ab ", "etaoinshrdlu  ", "aA1 .,;-_/=\n\t", "éßçàab 你好 ▁<s>0x41", " ", "xX "]
    texts = [t or "" for t in TEXTS]
    texts += ["".join(rng.choices(rng.choice(alphabets), k=rng.choice([1, 5, 40, 700]))) for _ in range(1500)]
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABC0123+/", k=20_000)))
    for text in texts:
        ids = [i for word in own.encode_words(own.split(text)) for i in word]
        assert ids == library.encode(text)
        assert own.decode(ids) == library.decode(ids)


def test_documents_are_encoded_whole(docs, files):
    library = sentencepiece.SentencePieceProcessor(model_file=files[1])
    want = []
    for i, text in [*enumerate(TEXTS), (5, TEXTS[5])]:
        ids = library.encode(text or "", add_eos=True)
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids)))
        want.append((i, len(ids), *digests))
    got = piece_merges.encode_and_decode(docs, files[1])
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert piece_merges.encode_and_decode(docs.limit(0), files[1]).count() == 0


def brute_force_alignment(rows, files):
    """Groups by common ends, links and counts, one document after the other."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    groups, documents = [], Counter()
    for _, text in rows:
        own = []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            cuts = []
            for ids, spell in ((ids_a, lambda i: len(a.id_to_token(i))), (ids_b, lambda i: 1 if b.is_byte(i) else len(b.id_to_piece(i).encode()) - 2 * b.id_to_piece(i).count("▁"))):
                cuts.append(np.cumsum([spell(i) for i in ids]).tolist())
            common = [0, *sorted(set(cuts[0]) & set(cuts[1]))]
            own = [
                tuple([i for i, end in zip(ids, ends) if low < end <= high] for ids, ends in zip((ids_a, ids_b), cuts))
                for low, high in zip(common, common[1:])
            ]
            if "▁" in text:  # comes back as a space
                own = []
        groups.append(own)
        documents.update({(x, y) for g, h in own for x in g for y in h})
    most = Counter()
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    for (i, _), own in zip(rows, groups):
        links = [(x, y) for g, h in own for x in g for y in h]
        shown = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in own)
        yield (
            i, sum(len(g) for g, _ in own), sum(len(h) for _, h in own), len(own), len(links),
            sum(documents[x] == most[x[0]] for x in links), sum(documents[x] for x in links),
            hashlib.sha256(shown.encode()).hexdigest() if own else "",
        )


def test_alignment_equals_brute_force(docs, files):
    rows = [*enumerate(TEXTS), (5, TEXTS[5])]
    got = alignment.align_tokenizers(docs, *files)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force_alignment(rows, files))
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_overlaps_links_and_groups_of_one_text():
    found = alignment.align(np.array([0, 2, 5, 6, 9]), np.array([0, 3, 5, 9]))
    assert [*zip(found.overlaps.rows(), found.overlaps.columns)] == [(0, 0), (1, 0), (1, 1), (2, 2), (3, 2)]
    assert found.group_a.tolist() == [0, 0, 1, 1] and found.group_b.tolist() == [0, 0, 1]
    assert [*zip(found.links.rows(), found.links.columns)] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (3, 2)]


def brute_force_clusters(rows, width, clusters, rounds):
    kept = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in kept[:clusters]]

    def assign():
        distances = [[sum((x - y) ** 2 for x, y in zip(v, c)) for c in centres] for _, v in kept]
        return [(min(d), d.index(min(d))) for d in distances]

    for _ in range(rounds):
        own = assign()
        for c in range(len(centres)):
            members = [v for (_, v), (_, cluster) in zip(kept, own) if cluster == c]
            if members:
                centres[c] = [sum(x) // len(members) for x in zip(*members)]
    own = assign()
    for (i, _), (distance, cluster) in zip(kept, own):
        digest = hashlib.sha256(",".join(map(str, centres[cluster])).encode()).hexdigest()
        yield i, cluster, distance, sum(d for d, c in own if c == cluster), sum(d for d, _ in own), digest


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).round(2).tolist()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(40)]  # copies
    rows += [(7, rows[7][1]), (8, [0.5] * 6), (300, None), (301, []), (302, [1.0] * 5), (303, [1.0, None] * 3),
             (304, [float("nan")] * 6), (305, [float("inf")] * 6), (306, [0.0] * 6)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    got = centroids.cluster_vectors(vectors.repartition(3), clusters=5, rounds=4, width=6)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force_clusters(rows, 6, 5, 4))
    assert centroids.cluster_vectors(vectors.limit(0)).count() == 0
    few = centroids.cluster_vectors(vectors.where("vec_id in (1, 2)"), width=6).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(1, 0), (2, 0)]


def test_blocks_are_lossless():
    rng = np.random.default_rng(2)
    vectors = np.vstack([rng.integers(-9, 9, (50, 8)), np.tile(rng.integers(-9, 9, (1, 8)), (300, 1))])
    blocks = centroids.encode_blocks(vectors)
    assert len(blocks) < 8
    assert (np.hstack([values[codes] for values, codes in blocks]) == vectors).all()
