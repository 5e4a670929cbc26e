"""Every operator over odd rows: nulls, empty and long texts, repeats, clashing column names, no rows at all."""

import pytest

from aerograph.llm import decontamination, html_extraction, language_id, packing, quality_rules, secret_scan, sharding, simhash_dedup, url_filter

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, key string, fingerprint string, quality int, shard int, n_words int"
PROSE = " ".join(f"word{i} the and of" for i in range(40))
ROWS = [
    (1, PROSE, "en", len(PROSE), "a", None, 1, 2, 3),
    (2, PROSE, "en", None, None, "x", None, None, None),
    (2, PROSE, None, None, None, "x", None, None, None),
    (3, None, "en", None, None, None, None, None, None),
    (4, "", None, 0, None, None, None, None, None),
    (5, " \t\n", "de", 3, None, None, None, None, None),
    (None, "der die und", "de", 11, None, None, None, None, None),
    (6, "long " * 60_000, "en", 300_000, None, None, None, None, None),
    (7, "é" * 5000, "fr", 5000, None, None, None, None, None),
]


@pytest.fixture(scope="module", params=["rows", "none"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)


def per_row(docs, result):
    assert result.count() == docs.count()


def test_operators_give_a_row_per_row(spark, docs):
    per_row(docs, quality_rules.judge(docs))
    per_row(docs, simhash_dedup.group_texts(docs))
    per_row(docs, secret_scan.scan(docs))
    per_row(docs, sharding.assign_shards(docs, n_shards=3))
    per_row(docs, html_extraction.extract(docs, "doc_id", "text"))
    per_row(docs, url_filter.judge_urls(docs, "doc_id", "text"))
    per_row(docs, language_id.predict(docs, language_id.learn(docs)))


def test_filters_keep_columns(spark, docs):
    items = spark.createDataFrame([(1, PROSE), (2, None), (3, "")], "item_id int, text string")
    for result in (
        quality_rules.keep_good(docs),
        simhash_dedup.keep_one_per_group(docs),
        decontamination.remove_leaks(docs, items),
        decontamination.remove_leaks(docs, items.limit(0)),
        secret_scan.mask_secrets(docs),
    ):
        assert result.columns == docs.columns
        result.collect()


def test_near_duplicates_and_leaks_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    groups = {(r["key"], r["component"]) for r in simhash_dedup.group_texts(docs).collect()}
    assert {(2, 1), (4, 3), (5, 3)} <= groups
    items = spark.createDataFrame([(9, PROSE.upper())], "item_id int, text string")
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, items).collect()} == {1, 2}


def test_one_row_stays_of_repeated_ids(spark):
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, PROSE), (1, PROSE), (2, PROSE), (2, other), (3, other), (None, other)]
    kept = simhash_dedup.keep_one_per_group(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, PROSE), (2, other)]


def test_packing_covers_every_id_once(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    pieces = packing.packed_documents(docs).collect()
    total = sum({(p["doc_id"], p["doc_tokens"]): p["doc_tokens"] for p in pieces}.values())
    repeated = next(p["doc_tokens"] for p in pieces if p["doc_id"] == 2)
    assert sum(p["length"] for p in pieces) == total + repeated
    assert packing.packed_documents(docs.limit(0)).count() == 0
