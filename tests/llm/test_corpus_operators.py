"""Each operator against a brute-force version, an exact round trip or held-out texts, on rows made up for the test."""

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitcast.llm import (language_id, near_duplicates, packing, quality_rules, secret_scan, segmentation, token_counts,
                         url_rules, vector_links, warc)
from hitcast.llm.groups import comparison_tasks, connected_components
from hitcast.llm.pieces import read_pieces, vocabulary_bytes

ENGLISH = "the of and to in is that it was for on are with as his they be at one have this from by hot word but what some".split()
FRENCH = "le la les de des et que qui dans pour pas sur une est avec plus par ce il elle sont nous vous mais très été où déjà".split()
FINNISH = "ja on ei se että hän oli mutta niin kun kuin myös joka ovat sen minä vain jos nyt hyvin mitä tämä kaikki yksi".split()
ODD_TEXTS = [None, "", " \n\t ", "x", "a\x00b", "é" * 50, "▁ _  two  spaces ", "word " * 3000, "日本語のテキスト 123", "same text here", "same text here"]


def prose(words, seed, n=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + (draw.choice(words) if i % 3 else "") for i in range(n))


def table(spark, texts):
    """Documents with columns whose names also stand in results."""
    rows = [(i, t, "en", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, kept string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def components(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200), (200, 300)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: m for i, m in components({x for e in edges for x in e}, edges).items()}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("limit, percent", [(10**9, 85), (150, 85), (10**9, 80)])
def test_duplicate_groups_equal_all_pairs(spark, monkeypatch, limit, percent):
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", limit)  # the small one cuts groups into blocks
    texts, draw = list(ODD_TEXTS), random.Random(1)
    for seed in range(6):
        words = prose(ENGLISH, seed).split()
        for edits in (0, 0, 1, 2, 3, 4, 8):
            own = list(words)
            for at in draw.sample(range(len(own)), edits):
                own[at] = "changed"
            texts.append(" ".join(own).upper() if edits == 1 else " ".join(own))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(range(len(sets)), links)
    got = near_duplicates.duplicate_groups(table(spark, texts), percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.duplicate_groups(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("limits", [(32_768, 400_000), (20, 700)])
def test_linked_vectors_equal_all_pairs(spark, monkeypatch, limits):
    monkeypatch.setattr(vector_links, "TASK_CODES", limits[0])
    monkeypatch.setattr(vector_links, "TASK_FLOATS", limits[1])
    draw = np.random.default_rng(3)
    base = draw.standard_normal((8, 32))
    rows = [list(map(float, b + draw.standard_normal(32) * s)) for b in base for s in (0, 0, .05, .15, .2, .25, .3)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [float("inf")] + [1.0] * 31]
    got = vector_links.linked_vectors(spark.createDataFrame(
        list(enumerate(rows + odd)), "vec_id long, embedding array<double>")).collect()
    units = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    want = components(range(len(rows) + len(odd)), [(a, b) for a, b in zip(*np.nonzero(near)) if a < b])
    degrees = [*(near.sum(1) - 1), *[0] * len(odd)]
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (degrees[i], want[i]) for i in want}


def test_a_long_chain_of_weak_matches_is_compared_by_buckets(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TASK_FLOATS", 2_000)
    monkeypatch.setattr(vector_links, "BUCKET", 8)
    draw, steps = np.random.default_rng(5), 600
    vectors = [draw.standard_normal(32)]
    for _ in range(steps - 1):  # neighbours lie on either side of the threshold
        vectors.append(vectors[-1] * 0.95 + draw.standard_normal(32) * 0.31)
    vectors = np.array(vectors + vectors[::50])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    ways, compare = [], vector_links._met_before
    monkeypatch.setattr(vector_links, "comparison_tasks", lambda rows, by, *rest: ways.append(rows.columns) or comparison_tasks(rows, by, *rest))
    assert compare(np.array([[3, -1]]), np.array([[3, 7], [4, -1]]), 2).tolist() == [[True, False]]
    got = vector_links.linked_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert any("met" in columns for columns in ways)
    group = components(range(len(vectors)), [(int(a), int(b)) for a, b in np.argwhere(near) if a < b])
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (int(near[i].sum()), group[i]) for i in group}


def test_few_pairs_at_the_threshold_share_no_bucket():
    draw = np.random.default_rng(8)
    signs, tables = vector_links.bucket_tables(5_000_000, 0.95)
    missed = 0
    for _ in range(20):
        a, b = draw.standard_normal((2, 2000, 64))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(1, keepdims=True) * a
        b = 0.95 * a + (1 - 0.95**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
        left, right = (vector_links.encode(x, signs, tables)[-1] for x in (a, b))
        missed += (left != right).all(1).sum()
    assert missed <= 5 * vector_links.MISS * 40_000


def test_quality_measures_equal_a_plain_count(spark):
    repeated = "one two three four five six seven eight nine " * 4
    texts = [*ODD_TEXTS, repeated, "a b c d e f g h x a b c d e f g h", "l1\nl1\n\nl2 # $\nl1", prose(ENGLISH, 1)]
    rows = {r["doc_id"]: r for r in quality_rules.judge_documents(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if grams[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = rows[i]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"], got["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    good = quality_rules.good_documents(table(spark, texts))
    assert [r["doc_id"] for r in good.collect()] == [len(texts) - 1] and good.columns == table(spark, []).columns


def test_frequent_words_are_counted_in_every_text(spark):
    # made-up words, each in five texts more than the next; copies of one text count once
    texts = [" ".join([f"own{i}", *(f"w{k}" for k in range(40) if (i * 7 + k * 31) % 1200 < 600 - 5 * k)]) for i in range(1200)]
    rows = spark.createDataFrame([(text, "ru") for text in texts + texts[:1] * 1200], "text string, lang string")
    found = set(quality_rules.stop_words(rows)) - set(quality_rules.STOP_WORDS)
    assert found == {f"w{k}" for k in range(quality_rules.FREQUENT_WORDS)}


def test_an_encoder_forgets_words_but_not_their_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read(), end=None, most_words=50)
    for i in range(20):
        # made-up words, new ones in every call
        texts = ["again and, again.", " ".join(f"made{'abcdefghij'[k]}{'klmnopqrstuvwxyzabcd'[i]}" for k in range(10))]
        want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
        assert len(encoder.known) < 80


def test_words_of_letters_go_straight_to_the_model():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read(), end=None)
    texts = [t for t in ODD_TEXTS if t] + ["Été, ÉTÉ *** naïve,*** Straße! ÿ don't dogs' x_y a1b e\u0301te\u0301 É\u0301 <|endoftext|> x<|endoftext|> İx a\tb\r"]
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
    text = "Häufige, Éclairs seltenere, Wörterbücher"
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.known.tokenizer = None  # a whole encoding would fail from here on
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want


@pytest.mark.parametrize("lower", [True, False])
@pytest.mark.parametrize("added", [[], ["cat"]])
def test_word_ids_of_other_tokenizers(lower, added):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, trainers
    made = Tokenizer(models.BPE(unk_token="?"))
    if lower:
        made.normalizer = normalizers.Lowercase()
    made.pre_tokenizer = pre_tokenizers.Whitespace()
    texts = ["The cats, concatenated. Été in PARIS!", "the Cat and the hat", "a  b\nc"]
    made.train_from_iterator(texts, trainers.BpeTrainer(vocab_size=80, special_tokens=["?"], show_progress=False))
    made.add_tokens(added)
    encoder = packing.WordEncoder(made.to_str(), end=None)
    assert encoder.known.plain == (lower and not added)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [made.encode(t).ids for t in texts]


def test_languages_of_texts_not_learned_from(spark):
    rows = [(prose(w, s), lang) for w, lang in ((ENGLISH, "en"), (FRENCH, "fr")) for s in range(20)] + [(None, "en"), ("x", None)]
    trees = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert trees.languages == ["en", "fr"]
    texts = [*ODD_TEXTS, prose(ENGLISH, 99), prose(FRENCH, 99), prose(FRENCH, 98, 90_000)]
    got = language_id.identify_languages(table(spark, texts), trees).orderBy("doc_id").collect()
    assert [r["language"]["lang_pred"] for r in got[-3:]] == ["en", "fr", "fr"]
    assert [r["language"]["lang_pred"] for r in got[:3]] == ["und"] * 3 and all(0 <= r["language"]["score"] <= 1 for r in got)
    nothing = language_id.learn_languages(table(spark, [None]))
    assert language_id.identify_languages(table(spark, ["a"]), nothing).first()["language"]["lang_pred"] == "und"


def test_archives_give_pages_back_and_filters_skip(spark, out_dir):
    pages = [(1, "http://a.org/x y\r\nz", "<p>é</p>"), (2, None, None), (3, "http://b.org", "<p>é</p>"), (4, "u", ""), (9, "v", "WARC/1.1\r\n\r\n" * 9000)]
    path = os.path.join(out_dir, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == 5 and got["<urn:row:1>"]["refers_to"] == "<urn:row:3>" and got["<urn:row:2>"]["refers_to"] == "<urn:row:4>"
    assert bytes(got["<urn:row:3>"]["payload"]).decode() == "<p>é</p>" and len(got["<urn:row:9>"]["payload"]) == 12 * 9000 * 1
    assert got["<urn:row:1>"]["payload"] is None and got["<urn:row:1>"]["payload_length"] == len("<p>é</p>".encode())
    assert got["<urn:row:1>"]["target_uri"] == "http://a.org/x%20y%0D%0Az"
    kept = warc.read_archives(spark, path, "record_type string, target_uri string")
    assert kept.where("record_type = 'revisit'").count() == 2 and kept.where("target_uri like 'http://b%'").count() == 1


def test_archive_contents_come_from_the_payloads(spark, out_dir):
    pages = spark.createDataFrame([(1, "u", "<p>é</p>"), (2, "v", "<p>é</p>"), (3, "w", ""), (4, "x", "abc")], "page_id long, url string, html string")
    path = os.path.join(out_dir, "archives")
    warc.write_archives(pages, path)
    damaged = os.path.join(out_dir, "damaged")
    os.mkdir(damaged)
    for name in os.listdir(path):
        if name.endswith(".warc.gz"):  # payload deliberately corrupted for the test, headers as they were
            with open(os.path.join(path, name), "rb") as f:
                whole = gzip.decompress(f.read())
            with open(os.path.join(damaged, name), "wb") as f:
                f.writelines(warc.pack_member(b"WARC/1.1" + r.replace(b"\r\n\r\nabc", b"\r\n\r\nabX")) for r in whole.split(b"WARC/1.1")[1:])
    got = {r["page_id"]: r for r in warc.archive_contents(spark, damaged).collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert {i: (r["payload_bytes"], r["payload_digest"]) for i, r in got.items()} == {
        i: (len(t.encode()), digest(t)) for i, t in {1: "<p>é</p>", 2: "<p>é</p>", 3: "", 4: "abX"}.items()}
    assert (got[1]["record_type"], got[1]["refers_to"]) == ("revisit", 2)


def test_url_rules_equal_trying_every_rule(spark):
    rules = url_rules.SITE_RULES + tuple(map(url_rules.word_rule, url_rules.BLOCKED_WORDS))
    draw = random.Random(2)
    urls = [None, "", "example.org/es/1", "http://", "HTTPS://WWW.Example.ORG/es/1?x#y", "http://notexample.org/es/", "http://a.com/Casino/1",
            *(f"http://{draw.choice(['', 'a.', 'spam-farm.'])}example.{draw.choice(['org', 'com', 'net'])}/{draw.choice(['es', 'en', 'de', 'fr'])}/{n}"
              for n in range(60))]
    rows = url_rules.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    for row in rows:
        host, path = url_rules.host_and_path(row["url"])
        fits = [r for r in rules if re.match(r.pattern, host + path)]
        best = max(fits, key=lambda r: (r.rank, r.name), default=None)
        assert (row["judged"]["rule"], row["judged"]["verdict"]) == ((best.name, best.verdict) if best else (None, "allow"))


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_packed_pieces_join_to_the_documents(spark, limits):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = [*ODD_TEXTS, *(prose(FRENCH, s, 40 * s) + ", it's... Ÿ!" for s in range(12))]
    rows = packing.pack_documents(table(spark, texts).withColumn("prompt", F.lit(5)), vocabulary("word_bpe_49k.json"), limits,
                                  prompt_tokens="prompt").collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        own = list(own)
        assert [r["offset"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert sum(r["length"] for r in own) <= limits.tokens and len(own) <= limits.segments
        assert sum(max(0, r["start"] + r["length"] - max(r["start"], 5)) for r in own) <= limits.loss_tokens


def test_secrets_are_found_and_masked(spark):
    # invented credentials
    draw = random.Random(4)
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    texts = [*ODD_TEXTS, *(f"the text {key(4)} has token = \"{key(40)}\" in it, order-{n}-{n}2345678901 not" for n in range(30)),
             "AKIA" + "Q7" * 8, "PassWord:abc password=token:abcdefgh12"]
    documents = table(spark, texts)
    tagger = secret_scan.learn_secrets(documents)
    assert tagger.tag(next(secret_scan.strings(f"a token = {key(38)}"))[1]) == [secret_scan.BEGIN]
    rows = secret_scan.scan_secrets(documents, tagger).orderBy("doc_id").collect()
    for row in rows:
        assert {(s["kind"], s["start"], s["end"]) for s in row["secrets"]} >= set(secret_scan.pattern_spans(row["text"] or ""))
    assert all(len(r["secrets"]) == 0 for r in rows[:len(ODD_TEXTS)])
    masked = [r["text"] for r in secret_scan.mask_secrets(secret_scan.scan_secrets(documents, None)).orderBy("doc_id").collect()]
    assert masked[:len(ODD_TEXTS)] == ODD_TEXTS and masked[-2] == "[secret]"
    assert masked[len(ODD_TEXTS)].count("[secret]") == 1 and masked[len(ODD_TEXTS)].endswith("not")


def test_secrets_are_learned_from_however_rare(spark, monkeypatch):
    # invented credential, in one text of 300
    monkeypatch.setattr(secret_scan, "SAMPLE_TEXTS", 8)
    monkeypatch.setattr(secret_scan, "SAMPLE_STRINGS", 8)
    monkeypatch.setattr(secret_scan, "MADE_LINES", 0)
    plain = [f"order-{n}-{n}2345678901 and part-{n}-{n}9876543210 are here" for n in range(299)]
    for n in range(3):
        secret = f"the token = \"{n}f3a9c07b15d2e84{n}\" is here"
        features = next(secret_scan.strings(secret))[1]
        assert secret_scan.learn_secrets(table(spark, [*plain, secret])).tag(features) == [secret_scan.BEGIN]
    assert secret_scan.learn_secrets(table(spark, plain)).tag(features) == [secret_scan.OUTSIDE]


def test_short_credentials_under_other_names_are_found(spark):
    # invented credentials
    found = {"pwd: Tr0ub4dor3x": "Tr0ub4dor3x", "auth = 'correcthorse' ok": "correcthorse", "my credential: Zebrafinch": "Zebrafinch"}
    plain = ["author: Montgomery", "the key question of 2024-10-11", "the private conversation", "call 5550123456 now"]
    documents = table(spark, [*found, *plain, *(f"order-{n}-{n}2345678901 of 2024-10-{n}" for n in range(10, 30))])
    rows = secret_scan.scan_secrets(documents, secret_scan.learn_secrets(documents)).orderBy("doc_id").collect()
    assert [[r["text"][s["start"]:s["end"]] for s in r["secrets"]] for r in rows] == [*([v] for v in found.values()), *[[]] * 24]


def test_segmentations_equal_trying_all(spark):
    pieces = read_pieces(vocabulary_bytes(vocabulary("piece_bpe_32k.model")))

    def every(word):
        if not word:
            yield 0.0, 0
        for end in range(1, len(word) + 1):
            head = word[:end]
            if head in pieces.score or end == 1:
                score, n = (pieces.score[head], 1) if head in pieces.score else (pieces.unknown, len(head.encode()))
                yield from ((score + s, n + m) for s, m in every(word[end:]))

    words = ["there", "a été", "x▁y", "日本", "in  it."]
    found = segmentation.Segmenter(pieces).segment(words, 4)
    counts = dict(token_counts.trie_counts({" " + w for w in words}, pieces))
    for word, got in zip(words, found):
        want = sorted(every(" " + word), reverse=True)
        assert np.allclose([s for s, _ in got], [s for s, _ in want[:4]])
        assert all(segmentation.decode_ids(ids, pieces) == word for _, ids in got)
        assert len({ids for _, ids in got}) == len(got)
        assert counts[" " + word] == len(got[0][1]) // 4


def test_texts_are_decoded_and_counted(spark):
    file = vocabulary("piece_bpe_32k.model")
    rows = segmentation.segment_texts(table(spark, ODD_TEXTS), file).withColumn("ids", F.get("segmentations", F.lit(0))["ids"])
    rows = token_counts.count_tokens(segmentation.decode_texts(rows, file), file).orderBy("doc_id").collect()
    assert [r["decoded"] for r in rows] == ODD_TEXTS
    assert [r["same_text"] for r in rows] == [None if t is None else True for t in ODD_TEXTS]
    assert [r["tokens"]["n_tokens"] for r in rows] == [len(r["ids"] or b"") // 4 for r in rows]
