"""Operators against plain versions, exact round trips and held-out labels, on rows made up for the tests."""

import base64
import random
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from aerograph.llm import decontamination, html_extraction, language_id, packing, quality_rules, secret_scan, sharding, simhash_dedup, token_shards, url_filter
from aerograph.llm.token_ids import WordEncoder, default_tokenizer


def made_up_texts(n, words=80, seed=0):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(300)]
    return [" ".join(draw.choices(vocabulary, k=words)) for _ in range(n)]


def test_repeated_windows(spark):
    texts = made_up_texts(20, 30) + ["a b c a b c a b c", "x x x x", "a b c d a b c", "a b"]
    rows = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in rows:
        words = row["row"]["text"].split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {p for i, w in enumerate(windows) if times[w] > 1 for p in (i, i + 1, i + 2)}
        assert row["quality"]["n_repeat_words"] == len(covered)


def test_clean_texts_in_languages_without_stop_words_stay(spark):
    latin, greek = (" ".join("".join(chr(first + n % 20) for n in (i, i // 20, 3 * i, 7 * i)) for i in range(90)) for first in (97, 945))
    rows = [(1, greek, "el"), (2, greek, None), (3, latin, "pl-PL"), (4, latin, "en"), (5, latin, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {row["doc_id"] for row in quality_rules.keep_good(docs).collect()} == {1, 2, 3}
    assert {row["doc_id"] for row in quality_rules.keep_good(docs.drop("lang")).collect()} == {1, 2}


def test_fingerprints_within_the_radius_link():
    draw = np.random.default_rng(0)
    prints = draw.integers(0, 1 << 62, 200)
    near = prints ^ (1 << draw.integers(0, 62, 200)) ^ (1 << draw.integers(0, 62, 200))
    prints = np.unique(np.concatenate([prints, near]))
    links = {(int(a), int(b)) for x, y in simhash_dedup.BKForest(prints, np.zeros(len(prints), int)).links(4) for a, b in zip(x, y)}
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert links == {(int(a), int(b)) for a, b in np.argwhere(apart <= 4) if a != b}
    for n_prints in (100, 10**7, 10**10):
        masks = simhash_dedup.block_masks(n_prints)
        changed = [sum(1 << int(b) for b in draw.choice(64, 4, replace=False)) for _ in range(200)]
        assert all(any(mask & bits == 0 for mask in masks) for bits in changed)


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    draw = np.random.default_rng(2)
    family = [int(x) for x in 0x1234567812345678 ^ (1 << draw.integers(0, 62, 300)) ^ (1 << draw.integers(0, 62, 300)) ^ (1 << draw.integers(0, 62, 300))]
    prints = sorted(set(family) | {int(x) for x in draw.integers(0, 1 << 62, 100)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")

    def components():
        links = simhash_dedup.near_links(table).collect()
        group = {p: p for p in prints}
        for a, b in links:
            old, new = group[a], group[b]
            group = {p: new if g == old else g for p, g in group.items()}
        return {frozenset(p for p in prints if group[p] == g) for g in set(group.values())}

    apart = np.bitwise_count(np.array(prints)[:, None] ^ np.array(prints)[None, :])
    group = list(range(len(prints)))
    for i, j in np.argwhere(apart <= 4):
        group = [group[j] if g == group[i] else g for g in group]
    expected = {frozenset(p for p, g in zip(prints, group) if g == name) for name in set(group)}
    assert components() == expected
    monkeypatch.setattr(simhash_dedup, "CROWDED", 20)
    assert components() == expected


def test_edited_benchmark_item_is_found(spark):
    item, *others = made_up_texts(6, 100, seed=3)
    words = item.split()
    edited = " ".join([*words[:50], "changed", *words[51:]])
    docs = [(1, f"{others[0]} {item} {others[1]}"), (2, f"{others[2]} {edited}"), (3, others[3]), (4, " ".join(words[:40]))]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(7, item)], "item_id int, text string")
    ).collect()
    assert {(r["doc_id"], r["start_word"], r["similarity"]) for r in found} == {(1, 100, 1.0), (2, 100, 91 / 101)}


def test_leaks_equal_a_search_over_all_windows(spark):
    draw = random.Random(8)
    items = [text for size in (5, 8, 20, 60, 100) for text in made_up_texts(3, size, seed=size)]
    docs = []
    for i in range(150):
        words = draw.choice(items).split()
        if i % 3 == 0:  # the halves change places
            words = words[len(words) // 2 :] + words[: len(words) // 2]
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(words))
            words[at : at + draw.randrange(2)] = draw.choices(["new", "words"], k=draw.randrange(2))
        before, after = made_up_texts(2, draw.choice([0, 3, 40]), seed=1000 + i)
        docs.append((i, " ".join([before, *words, after])))

    def shingles(text):
        words = text.split()
        return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]

    expected = {}
    for key, text in docs:
        for number, item in enumerate(items):
            own, wanted = shingles(text), Counter(shingles(item))
            size = min(len(own), wanted.total())
            best = 0
            for start in range(len(own) - size + 1):
                window = Counter(own[start : start + size])
                best = max(best, (window & wanted).total() / (window | wanted).total())
            if best >= 0.8:
                expected[key, number] = best
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    )
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()}
    assert found.items() <= expected.items()
    assert len(found) >= 0.98 * len(expected) > 50


def test_leaks_without_an_id_go_and_clean_rows_with_a_repeated_id_stay(spark):
    item, clean = made_up_texts(2, 60, seed=4)
    docs = spark.createDataFrame([(None, item), (1, item), (1, clean), (None, clean)], "doc_id int, text string")
    kept = decontamination.remove_leaks(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, clean), (None, clean)]


def test_secrets_behind_encodings():
    secret = "api_key: 'made0up1for2tests'"  # made up for the test
    inner = base64.b64encode(zlib.compress(secret.encode() * 2)).decode()
    for hidden in (urllib.parse.quote(secret), "".join(f"\\u{ord(c):04x}" for c in secret), inner, urllib.parse.quote(inner)):
        text = f"before {hidden} after"
        spans = secret_scan.find_secrets(text)
        assert spans and all(7 <= start < end <= 7 + len(hidden) for _, start, end in spans)
        assert not secret_scan.find_secrets(secret_scan.masked(text))
    assert secret_scan.find_secrets("token=abc 100% %41 aGVsbG8gd29ybGQgaGVsbG8=") == []


def test_every_language_keeps_its_words(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_WORDS", 3)
    rows = [("one two three four five six seven eight " * 3, "en"), ("ein zwei drei", "de")] * 2
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 10**6)
    assert language_id.learn(spark.createDataFrame(rows, "text string, lang string")).languages == ["de", "en"]


def test_every_copy_of_an_encoded_secret_is_found():
    hidden = base64.b64encode(b"password = made0up1for2tests").decode()  # made up for the test
    text = f"first: {hidden}\nagain: {hidden}\n"
    places = [text.index(hidden), text.rindex(hidden)]
    assert secret_scan.find_secrets(text) == [("assign", at, at + len(hidden)) for at in places]
    assert hidden not in secret_scan.masked(text)


def test_base64_behind_prefixes_and_over_lines():
    secret = b"name = me, password = made0up1for2tests, and more"  # made up for the test
    for data in (secret, zlib.compress(secret)):
        hidden = base64.b64encode(data).decode()
        for before in ("https://example.com/d/", "id_", "cfg-", "a/b-c_d/"):
            text = f"see {before}{hidden} there"
            assert secret_scan.find_secrets(text) == [("assign", 4 + len(before), len(text) - 6)]
        for width in (20, 32, 64):
            lines = "\n".join(hidden[at : at + width] for at in range(0, len(hidden), width))
            assert secret_scan.find_secrets(f"key:\n{lines}\n")
            assert not secret_scan.find_secrets(secret_scan.masked(f"key:\n{lines}\n"))
    alone = base64.b64encode(b"password=made0up1for2tests!").decode()  # made up for the test
    assert [span[1:] for span in secret_scan.find_secrets(f"{alone}\n{alone}")] == [(0, 36), (37, 73)]


def test_stream_that_unpacks_to_itself_ends():
    # Made up for the test: "copy" repeats the last 20 bytes, the others announce as many literal bytes as they say.
    bits = "010" + "000100001000110" * 2 + "0000000"
    copy = int(bits[::-1], 2).to_bytes(5, "little")
    five, twenty = (b"\0" + n.to_bytes(2, "little") + (0xFFFF - n).to_bytes(2, "little") for n in (5, 20))
    head = b"\x1f\x8b\x08\x08" + bytes(6) + b"name\0"
    stream = (head + twenty) * 2 + copy + five + copy + five + five + twenty + copy + five + five + twenty + (copy + twenty) * 4
    assert zlib.decompressobj(wbits=47).decompress(stream) == stream
    assert secret_scan.find_secrets(base64.b64encode(stream).decode()) == []


def test_url_rules():
    index = url_filter.RuleIndex(url_filter.RULES, {})
    judged = lambda url: index.judge(*url_filter.split_url(url))
    assert judged("https://WWW.example.com/en/1") == ("www.example.com/en/", "allow")
    assert judged("https://a.example.com/en/1") == ("example.com/en/", "block")
    assert judged("http://notexample.com/en/1") == ("com/", "allow")
    assert judged("http://example.com") == (None, "allow")
    assert judged("http://big-casino.org/x") == (None, "block")
    assert judged("casino") == judged(None) == (None, "allow")


def test_shards_are_balanced_and_numbered(spark):
    draw = random.Random(1)
    texts = made_up_texts(300) + ["the same text"] * 500
    docs = [(i, text[: draw.randint(1, 400)] if i < 300 else text) for i, text in enumerate(texts)]
    rows = sharding.assign_shards(spark.createDataFrame(docs, "doc_id int, text string"), n_shards=7).collect()
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["size"]
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) < 0.2 * max(sizes.values())
    for shard in sizes:
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_word_encoder_equals_the_tokenizer():
    texts = ["Don't STOP, it's 12.5% off!!", "naïve Ünder. <|endoftext|> x;y ...", "a b\x1cc d é.", "", "Thé. The. THE?!", "don'T. 'S 's!"]
    signs = [*"aBéÉİıßẞΣς'1½_<|> \n.,&~中ſÅ😀", "'s", "\u0301", "\x1c", "\u3000", "ﬁ", "the", "THE", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts += ["".join(random.Random(i).choices(signs, k=1 + i % 12)) for i in range(20_000)]
    encoder, tokenizer = WordEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_on_nothing():
    encoder = WordEncoder(default_tokenizer())
    assert encoder.encode(pa.array([], pa.string())) == [] and encoder.encode(pa.array([None, "", " "])) == [b""] * 3


def test_sequences_are_full():
    packer, lengths = packing.Packer(0), random.Random(2).choices(range(1, 6000), k=400)
    pieces = [p for i, n in enumerate(lengths) for p in packer.add(i, b"\1\0\0\0" * n)] + list(packer.finish())
    held = Counter()
    for _, _, ids, _, sequence, offset in pieces:
        assert held[sequence] == offset
        held[sequence] += len(ids) // 4
    padding = sum(0 if n & (n - 1) == 0 else packing.CAPACITY - n for n in held.values())
    assert sum(held.values()) == sum(lengths) and padding < packing.MAX_SLACK * sum(lengths)


def test_token_shards_round_trip(spark, scratch_dir):
    texts = made_up_texts(300, 60)
    docs = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    n = token_shards.write_shards(docs, f"{scratch_dir}/shards")
    rows = token_shards.read_shards(spark, f"{scratch_dir}/shards").collect()
    assert sorted(r["place"] for r in rows) == list(range(n))
    by_place = {r["place"]: r["ids"] for r in rows}
    order = token_shards.training_place(np.arange(n), n)
    stream = np.frombuffer(b"".join(by_place[int(p)] for p in order), token_shards.ID_TYPE)
    encoded = WordEncoder(default_tokenizer()).encode(pa.array(texts, pa.string()))
    expected = np.concatenate([np.append(np.frombuffer(ids, "<u4"), 1) for ids in encoded])
    assert (stream[: len(expected)] == expected).all() and (stream[len(expected) :] == 1).all()
    assert token_shards.read_shards(spark, f"{scratch_dir}/shards", n - 2).count() == 2


def test_language_of_held_out_words():
    draw = random.Random(0)
    endings = {"a": ["ing", "tion", "the"], "b": ["ung", "lich", "sch"]}
    make = lambda name: ("".join(draw.choices("aeionrst", k=4)) + draw.choice(endings[name])).encode()
    model = language_id.ByteTagger(["a", "b"])
    model.train([[make(name) for _ in range(500)] for name in endings], steps=120)
    right = [int(model.evidence([make(name)]).argmax()) == i for i, name in enumerate(endings) for _ in range(100)]
    assert sum(right) >= 190


def test_page_text():
    field = html_extraction.trained_field()
    pages = html_extraction.labelled_pages(50, seed=5)
    assert all(field.decode(html_extraction.leaf_blocks(page)) == labels for page, labels in pages)
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<b> two</b>\n three.<script>x='</p>'</script></article><footer>&copy; us</footer>"
    assert html_extraction.main_text(page, field) == "A & B One two three."


def test_lines_that_are_secrets_themselves_stay():
    # Base64 of made-up hex secrets over several lines, where some lines look like secrets themselves.
    data = b"key: " + b"0123456789abcdef" * 4
    lines = [f"{i:x}" * 32 for i in range(2, 5)]
    text = "\n".join([*lines, base64.b64encode(data).decode(), *lines])
    assert set(secret_scan.plain_secrets(text)) <= set(secret_scan.find_secrets(text))
    assert secret_scan._without_repeats(text, {("hex", 0, 32), ("hex", 0, 65)}, {("hex", 0, 32)}) >= {("hex", 0, 32)}


def test_comments_inside_the_article_go_and_text_behind_empty_pictures_stays():
    field = html_extraction.trained_field()
    story = "The council met on Monday to discuss the new bridge over the river, and agreed to build it next year."
    page = f"<article><p>{story}</p><svg/><p>{story}</p><div class='comments'><p>Reader says hi.</p></div></article>"
    assert html_extraction.main_text(page, field) == f"{story} {story}"


def test_open_list_items_take_linear_time():
    blocks = html_extraction.leaf_blocks("<ul>" + "<li>one item" * 4000 + "</ul>")
    assert len(blocks) == 4000 and all(block.features.count("in=li") == 1 for block in blocks)
    assert len({len(block.features) for block in blocks}) <= 2
    nested = html_extraction.leaf_blocks("<ul><li>a<ul class='inner'><li>b<li>c</ul><li>d</ul>")
    assert ["named=inner" in block.features for block in nested] == [False, True, True, False]
