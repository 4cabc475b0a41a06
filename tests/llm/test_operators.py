"""Corpus operators against brute force, round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapflow.llm import (byte_pairs, exact_dedup, language, line_dedup, packing, privacy, quality, sampling,
                          simhash, toxicity, urls)

WHITE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made(seed: int, words: int) -> str:
    """A made-up text."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(string.ascii_lowercase, k=r.randint(2, 8))) for _ in range(words))


ODD_TEXTS = [None, "", " \t\n", "one", "one\ttwo", "one  two", made(1, 60), made(1, 60), made(1, 60).replace(" ", "\n", 3),
             made(1, 300), made(1, 300) + " end", "long" * 30_000, "é ñ ß 日本 ٣" * 5, made(2, 10) * 40]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else "s", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def reached(nodes, linked) -> dict:
    """Smallest node that each node reaches, by trying all pairs."""
    label = {n: n for n in nodes}
    pairs = [(a, b) for a, b in combinations(nodes, 2) if linked(a, b)]
    while True:
        before = dict(label)
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_exact_duplicates(odd, empty):
    found = by_id(exact_dedup.exact_duplicates(odd))
    groups = {}
    for i, t in enumerate(ODD_TEXTS):
        groups.setdefault(WHITE.sub(" ", t or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(found[i]) == (i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_cuckoo_index_grows_and_forgets():
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(3000)]
    index = exact_dedup.CuckooIndex(2)
    for d in digests:
        assert index.find(d) < 0
        index.insert([d, 0, 1])
    assert index.buckets > 2 and all(index.find(d) >= 0 for d in digests)
    for d in digests[::2]:
        index.delete(d)
    assert [index.find(d) >= 0 for d in digests] == [i % 2 == 1 for i in range(3000)]


def test_withdrawn_digests_leave_the_index(spark):
    row = lambda name, deleted: (hashlib.sha256(name.encode()).hexdigest(), 1, 1, deleted)
    entries = spark.createDataFrame([row("a", False), row("a", False), row("b", False), row("b", True), row("c", True)],
                                    "digest string, keep_id bigint, group_size bigint, deleted boolean")
    assert [(r["digest"], r["group_size"]) for r in exact_dedup.live_digests(entries, 5).collect()] == [(row("a", 0)[0], 2)]


def test_a_withdrawn_copy_leaves_the_others(spark):
    row = lambda keep, size, deleted: (hashlib.sha256(b"a").hexdigest(), keep, size, deleted)
    live = lambda *rows: [tuple(r)[2:] for r in exact_dedup.live_digests(spark.createDataFrame(
        list(rows), "digest string, keep_id bigint, group_size bigint, deleted boolean"), 5).collect()]
    assert live(row(1, 3, False), row(7, 1, True)) == [(1, 2)]
    assert live(row(1, 3, False), row(1, 1, True)) == [(exact_dedup.NO_ID, 2)]
    assert live(row(1, 3, False), row(7, 2, True), row(1, 1, True)) == []


def test_lines_of_many_sites_equal_a_plain_count(spark):
    r = random.Random(8)
    pages = [(i, "\n".join(r.choices(["menu", "a", "b", f"own {i % 3}", *map(str, range(200))], [20, 3, 3, 9] + [1] * 200, k=4)), "en",
              f"site {i % 3 if i % 7 else 'small'}", None) for i in range(900)]
    sites: dict = {}
    for _, text, _, site, _ in pages:
        sites.setdefault(site, set()).add(text)
    lines = {site: Counter(x for text in texts for x in set(text.split("\n"))) for site, texts in sites.items()}
    everywhere, total = sum(lines.values(), Counter()), sum(map(len, sites.values()))
    bad = {site: {x for x, n in found.items() if n >= 3 and n > .06 * len(sites[site])
                  and n + 60 * everywhere[x] / total > .06 * (len(sites[site]) + 60)} for site, found in lines.items()}
    out = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(pages, SCHEMA)))
    assert {i: r["text"] for i, r in out.items()} == {i: "\n".join(x for x in text.split("\n") if x not in bad[site])
                                                     for i, text, _, site, _ in pages}
    assert all(bad.values())


def test_boilerplate_goes_only_from_its_site(spark, empty):
    rows = [(i, f"menu\n{made(i, 5)}\n\nfoot" if i % 2 else made(i, 5), "en", "a", i) for i in range(40)]
    rows += [(99, "menu\nx", None, "b", None), (100, "menu", None, None, None), (101, None, None, "a", None)]
    out = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)))
    assert {i: r["text"] for i, r in out.items()} == {
        **{i: f"{made(i, 5)}\n" if i % 2 else made(i, 5) for i in range(40)}, 99: "menu\nx", 100: "menu", 101: None}
    assert line_dedup.drop_boilerplate(empty).count() == 0


def test_small_sites_lose_their_boilerplate(spark):
    texts = [f"menu\n{made(i, 5)}" if i < 3 else f"twice\n{made(i, 5)}" if i < 5 else made(i, 5) for i in range(9)]
    out = by_id(line_dedup.drop_boilerplate(spark.createDataFrame([(i, t, None, "a", None) for i, t in enumerate(texts)], SCHEMA)))
    assert [out[i]["text"] for i in range(9)] == [t.removeprefix("menu\n") for t in texts]


def test_ordinary_lines_stay(spark):
    texts = [("menu\n" if i < 16 else "ordinary\n" if i < 26 else "") + made(i, 5) for i in range(200)]
    out = by_id(line_dedup.drop_boilerplate(spark.createDataFrame([(i, t, None, "a", None) for i, t in enumerate(texts)], SCHEMA)))
    assert [out[i]["text"] for i in range(200)] == [t.removeprefix("menu\n") for t in texts]


def test_bounds_pad_least():
    r = random.Random(3)
    lengths = sorted(r.sample(range(1, 60), 9))
    counts = [r.randint(1, 9) for _ in lengths]
    sums = [n * c for n, c in zip(lengths, counts)]
    def padding(chosen):
        return sum(c * (min(b for b in chosen if b >= n) - n) for n, c in zip(lengths, counts))
    best = min(padding((*x, lengths[-1])) for k in range(3) for x in combinations(lengths[:-1], k))
    assert padding(packing.best_bounds(lengths, counts, sums, 3)) == best


def test_batches_hold_the_budget(spark, odd, empty):
    lengths = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") * F.col("id") % 1999).alias("n_tokens"))
    batches = Counter()
    for r in packing.pack(lengths.union(lengths.limit(5)), batch_tokens=4096).collect():
        assert r["n_tokens"] <= r["bucket_length"]
        batches[r["bucket_length"], r["batch_id"]] += 1
    assert sum(batches.values()) == 3005
    for (length, batch), n in batches.items():
        most = max(1, 4096 // max(length, 1))
        assert n == most or n < most and (length, batch + 1) not in batches
    assert {i: r["n_tokens"] for i, r in by_id(packing.pack_documents(odd)).items()} == {
        i: len(WHITE.sub(" ", t or "").split(" ")) - WHITE.sub(" ", t or "").startswith(" ") - WHITE.sub(" ", t or "").endswith(" ")
        if (t or "").strip() else 0 for i, t in enumerate(ODD_TEXTS)}
    assert packing.pack_documents(empty).count() == 0


def test_equal_lengths_need_no_padding(spark):
    lengths = spark.range(5).select(F.lit(1001).alias("n_tokens"))
    assert {r["bucket_length"] for r in packing.pack(lengths).collect()} == {1001}


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    found = by_id(simhash.near_duplicates(odd))
    codes = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    near = lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 3
    assert {i: r["component_id"] for i, r in found.items()} == reached(list(codes), near)
    assert codes[0] == codes[1] == codes[2] == 0
    assert by_id(simhash.keep_one_of_each(odd)).keys() == {r["component_id"] for r in found.values()}
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprints_equal_a_plain_count(odd):
    import xxhash
    for i, row in by_id(simhash.near_duplicates(odd)).items():
        words = [w for w in WHITE.split("".join(c.lower() if c.isascii() else c for c in ODD_TEXTS[i] or "")) if w]
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        code = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert int(row["fingerprint"], 16) == code, i


def test_grid_finds_every_close_pair(spark):
    r = random.Random(5)
    codes = [r.getrandbits(64) for _ in range(30)]
    for code in list(codes):
        for bits in (1, 2, 3, 4):
            codes.append(code ^ sum(1 << b for b in r.sample(range(64), bits)))
    signed = {c - (c >> 63 << 64): c for c in codes}
    found = simhash.near_pairs(spark.createDataFrame([(c,) for c in signed], "code bigint")).collect()
    expected = {frozenset((a, b)) for a, b in combinations(signed, 2) if (signed[a] ^ signed[b]).bit_count() <= 3}
    assert {frozenset(x) for x in found} == expected


def test_text_counts(odd):
    found = by_id(quality.text_counts(odd))
    for i, text in enumerate(t or "" for t in ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if WHITE.sub("", x)]
        assert tuple(found[i])[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                        len(lines) - len(set(lines)), len(covered)), i


def test_binomial_bound_and_cutoffs(spark, odd, empty):
    from math import comb
    cases = [(0, 50), (2, 50), (7, 400), (5, 5)]
    exact = [sum(comb(n, k) * .02 ** k * .98 ** (n - k) for k in range(r + 1)) for r, n in cases]
    tail = spark.createDataFrame(cases, "r bigint, n bigint").select(quality.binomial_tail(F.col("r"), F.col("n"), .02))
    assert np.allclose([r[0] for r in tail.collect()], exact)
    good = spark.range(5000).select(F.lit(1).alias("length_class"), *[F.lit(0).cast("bigint").alias(s) for s in quality.SHARES[1:]],
                                    F.when(F.col("id") % 20 == 0, 30).otherwise(2).cast("bigint").alias("symbols"))
    cutoffs = {r["share"]: r["cutoff"] for r in quality.proven_cutoffs(good).collect()}
    assert cutoffs == {"symbols": 30, "repeats": 0, "lines": 0, "shouts": 0}
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.judge_quality(odd, labels).count() == len(ODD_TEXTS)
    assert quality.judge_quality(empty, labels).count() == 0


def test_copies_of_a_good_text_prove_nothing_more(spark):
    # Made-up texts of 30 words: 90 different ones or 90 copies, and one full of symbols.
    def kept(seeds):
        rows = [(i, made(seed, 30), None, None, None) for i, seed in enumerate(seeds)] + [(900, made(900, 30) + " " + "#" * 90, None, None, None)]
        docs = spark.createDataFrame(rows, SCHEMA)
        return by_id(quality.judge_quality(docs, docs.where("doc_id < 900").select("doc_id", F.lit(1).alias("quality"))))[900]["kept"]
    assert not kept(range(90))
    assert kept([1] * 90)


def test_few_labels_prove_some_cutoffs(spark):
    good = lambda n: spark.range(n).select(F.lit(3).alias("length_class"), *[
        F.when(F.col("id") == 0, at).otherwise(0).cast("bigint").alias(s) for at, s in enumerate(quality.SHARES)])
    found = lambda n: {r["share"]: r["cutoff"] for r in quality.proven_cutoffs(good(n)).collect()}
    assert found(85) == {}
    assert found(86) == {"symbols": 0}
    assert found(200) == {"symbols": 0, "repeats": 1, "lines": 2, "shouts": 3}


def test_pseudonyms_keep_format_and_links(spark, odd):
    # Invented personal data.
    text = ("a.b@mail.example.com 4539578763621486 4539-5787-6362-1486 4539578763621487 +1 (555) 555-5657 132.201.103.247\n"
            "123-45-6789 29.02.1984 1984-02-29 1999-02-31 " + "ab12" * 10)
    out = by_id(privacy.pseudonymise(spark.createDataFrame([(1, text), (2, "x 4539578763621486.")], "doc_id int, text string"), "k"))
    before, after = text.split(), out[1]["text"].split()
    same = [a == b for a, b in zip(before, after)]
    assert [b for b, s in zip(before, same) if s] == ["4539578763621487", "+1", "(555)", "1999-02-31"]
    shape = lambda x: re.sub(r"\d", "9", x)
    assert [shape(x) for x in after[1:7]] == [shape(x) for x in before[1:7]]
    card = after[1]
    assert after[2].replace("-", "") == card and out[2]["text"] == f"x {card}."
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    day, month, year = after[9].split(".")
    assert after[10] == f"{year}-{month}-{day}"
    assert [r["text"] for r in privacy.pseudonymise(odd, "k").orderBy("doc_id").collect()] == ODD_TEXTS


def test_other_forms_of_dates_and_phone_numbers(spark):
    # Invented personal data.
    texts = ["1985-03-07", "1985-03-07T10:00", "1985-3-7", "3/7/1985", "7.3.1985",
             "555-123-4567", "555.123.4567", "555 123 4567", "(555) 123 4567"]
    out = by_id(privacy.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k"))
    day, timed, *short, phone, dots, spaces, area = [out[i]["text"] for i in range(len(texts))]
    year, month, date = day.split("-")
    m, d = int(month), int(date)
    assert day != texts[0] and timed == f"{day}T10:00"
    assert short == [f"{year}-{m}-{d}", f"{m}/{d}/{year}", f"{d}.{m}.{year}"]
    assert phone != texts[5] and dots == phone.replace("-", ".") and spaces == phone.replace("-", " ")
    assert area == f"({phone[:3]}) {spaces[4:]}"


def test_valid_numbers_stay_valid(spark):
    # Invented numbers; the accounts are examples from the public standard.
    social = [f"{a:03d}-{g:02d}-{n:04d}" for a in (1, 665, 667, 899) for g in (1, 50, 99) for n in range(1, 9999, 199)]
    accounts = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606", "DE88370400440532013000"]
    plain = ["version 1.2.3.4", "000-12-3456", "666-12-3456"]
    out = by_id(privacy.pseudonymise(spark.createDataFrame(list(enumerate(social + accounts + plain)), "doc_id int, text string"), "k"))
    made_social = [out[i]["text"] for i in range(len(social))]
    assert len(set(made_social)) == len(social) and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in made_social)
    made_accounts = [out[len(social) + i]["text"] for i in range(4)]
    for before, after in zip(accounts[:3], made_accounts):
        code = after.replace(" ", "")
        assert before != after and re.sub(r"\d", "9", before) == re.sub(r"\d", "9", after)
        assert int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1
    assert made_accounts[3] == accounts[3]
    assert [out[len(social) + 4 + i]["text"] for i in range(3)] == plain


def test_feistel_is_a_permutation(spark):
    made_codes = spark.range(17 * 23).select(privacy.feistel(F.col("id"), F.lit(17), F.lit(23), "k", "test"))
    assert sorted(r[0] for r in made_codes.collect()) == list(range(17 * 23))


def test_language_on_held_out_texts(spark, odd, empty):
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"]}
    text = lambda lang, i: " ".join("".join(random.Random(f"{lang}{i}{k}").choices(sounds[lang], k=3)) for k in range(9))
    docs = spark.createDataFrame([(i, text("aabb"[i % 2 * 2:][:2], i), "aabb"[i % 2 * 2:][:2]) for i in range(200)],
                                 "doc_id int, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 100"), per_language=40)
    judged = language.identify(docs.where("doc_id >= 100"), model)
    assert judged.where("lang = lang_pred").count() == 100
    assert judged.where("score < 0 OR score > 1").count() == 0
    unknown = language.identify(odd, model).where("lang_pred = 'und'")
    assert sorted(r["doc_id"] for r in unknown.collect()) == [0, 1, 2]
    assert language.fit_languages(empty) is None and language.identify(odd, None).where("lang_pred <> 'und'").count() == 0


def test_repeated_ids_do_not_multiply(spark):
    docs = spark.createDataFrame([(1, f"text {i % 3}", "en") for i in range(300)] + [(None, "x", "de")], "doc_id int, text string, label string")
    drawn = sampling.sample_per_class(docs, 100).collect()
    assert sorted(r["text"] for r in drawn) == ["text 0", "text 1", "text 2", "x"]
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("label"))
    assert [r["count"] for r in sampling.sample_per_class(many, 500).groupBy("label").count().collect()] == [500, 500]


def test_texts_in_other_languages_are_dropped(spark):
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"]}
    text = lambda lang, i: " ".join("".join(random.Random(f"{lang}{i}{k}").choices(sounds[lang], k=3)) for k in range(9))
    rows = [(i, text(lang, i), lang if i < 150 else None, None, None) for i in range(200) for lang in [["aa", "bb"][i % 2]]]
    other = "Привет как дела сегодня хорошая погода в нашем городе"
    kept = by_id(language.keep_identified(spark.createDataFrame(rows + [(900, other, None, None, None), (901, "дом", None, None, None)], SCHEMA)))
    assert kept.keys() == {*range(200), 901}
    assert all(kept[i]["lang"] == ["aa", "bb"][i % 2] for i in range(200))


def test_unlabelled_texts_are_kept(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string")).union(
        spark.createDataFrame([(100, "12 + 3", None, None, None), (101, "日本", None, None, None)], SCHEMA))
    kept = language.keep_identified(unlabelled)
    assert kept.columns == unlabelled.columns
    assert sorted(by_id(kept)) == [*range(3, len(ODD_TEXTS)), 101]


def test_toxicity_on_held_out_texts(spark, odd, empty):
    # Invented insults: words that start with "grumf".
    def text(i):
        return made(i, 40) + (" grumfa grumfo you are pathetic" if i % 5 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id int, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id int, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    wrong = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).where("predicted <> int(doc_id % 5 = 0)")
    assert wrong.count() == 0
    assert toxicity.score_toxicity(odd, model).where("predicted = 1 OR score IS NULL").count() == 0
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity(empty, labels)).count() == len(ODD_TEXTS)


def test_byte_pairs_round_trip(odd, empty):
    import tiktoken
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    # A short list of frequent words, so that both ways of merging are used.
    for r in byte_pairs.decode(byte_pairs.encode(odd, ranks, most=40), ranks).collect():
        text = ODD_TEXTS[r["doc_id"]] or ""
        assert np.frombuffer(r["tokens"], "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    assert byte_pairs.encode(empty, ranks).count() == 0


def test_short_and_long_words_merge_alike():
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    r = random.Random(5)
    for size in [0, 1, 2, 3, 9, 30, 64, 65, 200] * 20:
        word = bytes(r.choices("aetions é".encode(), k=size))
        assert byte_pairs.merge_by_scan(word, ranks) == byte_pairs.merge_by_queue(word, ranks)


def test_blocks_reach_aliases_unless_allowed(spark):
    pages = [(1, "http://A.net/es/x?q"), (2, "https://b.org/y#top"), (3, "http://www.example.com/en/1"), (4, "http://c.org/"),
             (5, None), (6, "no address"), (7, "http://example.com/en/"), (8, "http://notexample.com/en/")]
    links = [("https://b.org/y", "http://A.net/es/x?q"), ("http://www.example.com/en/1", "https://b.org/y")]
    out = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), spark.createDataFrame(links, "a string, b string"))
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in out.collect()} == {
        1: ("a.net", "/es/x", "net/es/", "block"), 2: ("b.org", "/y", None, "block"),
        3: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 4: ("c.org", "/", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.com", "/en/", "example.com/en/", "block"),
        8: ("notexample.com", "/en/", "com/", "allow")}


def test_declared_links(spark):
    html = '<LINK href="/main" rel="canonical"><meta http-equiv="refresh" content="0; url=https://b.org/new">'
    pages = spark.createDataFrame([("http://a.org/x?y", html), ("http://a.org/z", None)], "url string, html string")
    assert sorted(r["b"] for r in urls.declared_links(pages).collect()) == ["http://a.org/main", "https://b.org/new"]


def test_links_are_resolved_as_in_a_browser(spark):
    from urllib.parse import urljoin
    bases = ["http://a.org/d/e/x?y#z", "https://a.org", "http://a.org/"]
    links = ["//b.org/y", "y.html", "./y", "../y?a=1", "../../../y", "/m/../n/./o", "?q=1", "https://c.org/", "d/", "..", "mailto:x", "y?z=../w"]
    table = spark.createDataFrame([(b, x) for b in bases for x in links], "base string, link string")
    for row in table.select("base", "link", urls.resolved(F.col("base"), F.col("link")).alias("found")).collect():
        expected = urljoin(row["base"] if row["base"] != "https://a.org" else "https://a.org/", row["link"])
        if row["base"] == "https://a.org" and row["link"].startswith("?"):
            expected = "https://a.org" + row["link"]
        assert row["found"] == expected, row
    html = '<link rel="canonical" href="/p?a=1&amp;b=&#39;2&#x27;">'
    assert urls.declared_links(spark.createDataFrame([("http://a.org/x", html)], "url string, html string")).first()["b"] == "http://a.org/p?a=1&b='2'"


def test_blocks_equal_a_plain_walk(spark):
    r = random.Random(4)
    names = [f"http://{h}/{p}{i}" for i in range(12) for h, p in (("a.net", "es/"), ("b.org", ""), ("www.example.com", "en/"), ("c.org", ""))]
    links = [(r.choice(names), r.choice(names)) for _ in range(30)]
    component = reached(names, lambda a, b: (a, b) in links or (b, a) in links)
    blocked = {component[x] for x in names if "a.net" in x}
    pages = spark.createDataFrame([(i, x, "other") for i, x in enumerate(names * 2)], "page_id int, url string, verdict string")
    for row in urls.judge_urls(pages, spark.createDataFrame(links, "a string, b string")).collect():
        rule = "block" if "a.net" in row["url"] else "allow" if "example" in row["url"] else None
        assert row["verdict"] == (rule or ("block" if component[row["url"]] in blocked else "allow"))
    assert urls.judge_urls(pages.limit(0), spark.createDataFrame([], "a string, b string")).count() == 0


def test_variants_of_an_address_are_linked(spark, tmp_path):
    same = ["http://a.net/es", "https://www.a.net/es/", "https://m.A.net/es?utm_source=feed#top", "http://a.net/es/?gclid=1"]
    other = ["http://a.net/es?page=2", "http://b.a.net/es", "http://a.net/e", "http://m.net/", "http://net/", None, "es",
             "http://c.org/?to=http://a.net/es/", "https://c.org/?to=http://a.net/es/"]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(same + other)], "page_id int, url string, html string")
    links = urls.variant_links(pages).collect()
    assert {x for link in links for x in link} == {*(x.split("#")[0] for x in same), *other[-2:]}
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts = {r["page_id"]: r["verdict"] for r in urls.judge_pages(spark, str(tmp_path)).collect()}
    assert verdicts == {i: "block" if i < len(same) else "allow" for i in range(len(same + other))}
