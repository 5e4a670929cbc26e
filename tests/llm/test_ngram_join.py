"""Similar sets of word n-grams against a comparison of all pairs, on texts made up for the tests."""

import random

import numpy as np
import pytest

from aerograph.llm import ngram_join

SCHEMA = "doc_id bigint, text string, key string, n_shingles int, digest string, component string"


def plain_components(rows):
    """{(key, text): (set size, component)} from all pairs."""
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, row in zip(group, rows):
        least[g] = min(least.get(g, 1 << 60), row[0])
    return sorted((row[0], len(s), least[g]) for row, s, g in zip(rows, sets, group))


def made_up_texts(seed):
    """Families of texts that differ by a few words around the threshold, long and short, with a shared passage."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(2000)]
    passage = draw.choices(words, k=30)
    texts = []
    for family in range(25):
        base = draw.choices(words, k=draw.choice([1, 2, 3, 6, 12, 25, 60, 200, 700]))
        if family % 3 == 0:
            base += passage
        for _ in range(draw.choice([1, 2, 5, 30])):
            copy = base[: len(base) - draw.randrange(3)]
            for _ in range(draw.randrange(1 + len(base) // 40)):
                copy[draw.randrange(len(copy))] = draw.choice(words) if copy else ""
            texts.append(" ".join(copy).upper() if draw.random() < 0.1 else " \t".join(copy))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("few", [False, True])
def test_components_equal_all_pairs(spark, monkeypatch, few):
    if few:  # small bounds, so that blocks, frequent shingles and shuffled texts all occur
        for name, value in {"MIN_FREQUENT": 3, "BLOCK_TEXTS": 4, "BROADCAST_MEMBERS": 5}.items():
            monkeypatch.setattr(ngram_join, name, value)
    texts = [*made_up_texts(3 + few), "", None, " \n", "one", "one", "One two", "long " * 60_000]
    rows = [(i * 3, text, "x", i, None, None) for i, text in enumerate(texts)]
    result = ngram_join.group_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, result)) == plain_components(rows)


def test_repeated_and_null_keys(spark):
    text, other = "a b c d", "e f g h"
    rows = [(5, text), (5, other), (3, other), (None, text), (None, None), (None, "only this")]
    result = ngram_join.group_similar(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, result), key=str) == sorted([(5, 2, 5), (5, 2, 3), (3, 2, 3), (None, 2, 5), (None, 0, None), (None, 1, None)], key=str)
    assert ngram_join.group_similar(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_links_within_a_block():
    draw = np.random.default_rng(0)
    base = draw.integers(0, 1 << 60, 120).astype(np.uint64)
    sets = [np.unique(np.where(draw.random(120) < 0.05, draw.integers(0, 1 << 60, 120).astype(np.uint64), base)) for _ in range(60)]
    group, plain = list(range(60)), list(range(60))
    for i, j in ngram_join.linked(sets):
        group = [group[j] if g == group[i] else g for g in group]
    for i in range(60):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 90 * (len(sets[i]) + len(sets[j]) - common):
                plain = [plain[j] if g == plain[i] else g for g in plain]
    assert [group.index(g) for g in group] == [plain.index(g) for g in plain] and len(set(group)) < 60


def test_similar_sets_share_a_mark():
    draw = np.random.default_rng(1)
    for size in (1, 5, 9, 10, 19, 40, 300, 3000):
        a = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
        for gone in range(size // 10 + 1):
            b = np.sort(draw.choice(a, size - gone, replace=False))  # at least nine tenths in common
            marks = [ngram_join.part_marks(s, size + size // 9) for s in (a, b)]
            assert len(np.intersect1d(*marks))


def test_texts_of_common_phrases_are_not_all_compared(spark, monkeypatch):
    """Texts put together from the same phrases form one cluster; only near copies are compared."""
    for name, value in {"MIN_FREQUENT": 3, "BLOCK_TEXTS": 4}.items():
        monkeypatch.setattr(ngram_join, name, value)
    draw = random.Random(5)
    phrases = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(8)) for _ in range(60)]
    texts = [" ".join(draw.sample(phrases, 12)) for _ in range(60)]
    rows = [(i, text) for i, text in enumerate([*texts, *(text + " end" for text in texts[:10])])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    digests = [(i, i, len(ngram_join.shingle_set(text)), 0) for i, text in rows]
    nodes = spark.createDataFrame(digests, "digest bigint, doc_id bigint, n_shingles bigint, cluster bigint").join(docs, "doc_id")
    nodes = nodes.selectExpr("digest", "xxhash64(text) text_hash", "n_shingles", "cluster")
    groups = {}
    for row in ngram_join._groups(docs, "text", nodes).collect():
        groups.setdefault(row.group, set()).add(row.digest)
    assert max(map(len, groups.values())) <= 4
    assert all(any({i, 60 + i} <= group for group in groups.values()) for i in range(10))


def test_crowded_groups_are_marked_by_one_python_process_a_task(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c e")], "doc_id int, text string")
    placed = docs.selectExpr("bigint(doc_id) digest", "xxhash64(text) text_hash", "7L group", "2L longest", "2 n_blocks")
    marks = ngram_join._member_marks(docs, "text", placed)
    marks.explain("simple")
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert {(row.digest, row.group) for row in marks.collect()} == {(1, 7), (2, 7)}
