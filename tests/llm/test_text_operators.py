"""Text operators on small rows made up for these tests, odd ones included."""

import os
import random
import re
import time
from collections import Counter
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from orbitline.llm import (decontaminate, fingerprints, html_text, language, licenses, packing, quality, simhash,
                           token_counts, urls)

SCHEMA = "doc_id long, text string, lang string, score string"  # score: a column whose name clashes with results
ODD = [(1, None, None, "x"), (2, "", "en", None), (3, " \n\t", "en", "x"), (4, "12 34 !!", "en", "x"),
       (5, "The same words again and again", "en", "x"), (6, "The same words again and again", "en", "x"),
       (7, "word " * 30_000, "en", "x"), (8, "é🙂 ü", None, "x")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_language_prefers_the_larger_share_and_names_both(spark):
    english, german = "the thing that they think with this other", "der die und nicht eine schön über zwischen"
    docs = spark.createDataFrame([(i, t, lang, "") for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 5)], SCHEMA)
    model = language.train_languages(docs)
    mixed = spark.createDataFrame([(f"{english} " * 10 + f"{german} " * 5,), ("12 !",), (None,)], "text string")
    rows = mixed.select(language.language_of(spark, model)(F.col("text")).alias("r")).collect()
    assert rows[0].r.lang == "en" and sorted(rows[0].r.languages) == ["de", "en"] and 0.55 < rows[0].r.share < 0.8
    assert [r.r.lang for r in rows[1:]] == ["und", "und"]


def test_language_without_training_rows_is_undetermined(spark, odd_docs, no_docs):
    predict = language.language_of(spark, language.train_languages(no_docs))
    assert {r.l for r in odd_docs.select(predict(F.col("text")).lang.alias("l")).collect()} == {"und"}


def test_quality_learns_shouting_from_held_in_rows(spark, odd_docs, no_docs):
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("abcdefgh") for _ in range(4))
    rows = [(i, " ".join(w.upper() + "!!" if i % 2 else w for w in (word() for _ in range(40))), None, None) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(300)] + [(0, 0), (1, None)], "doc_id long, quality int")
    weights = quality.learn_from(docs, labels)
    score = quality.quality_score(spark, weights)
    held = docs.where(quality.held_out()).select("doc_id", score("text").alias("s")).collect()
    assert held and all((r.s >= 0.3) == (r.doc_id % 2 == 0) for r in held)
    assert all(0 <= r.s <= 1 for r in odd_docs.select(score("text").alias("s")).collect())
    untrained = quality.quality_score(spark, quality.learn_from(no_docs, labels))
    assert {r.s for r in odd_docs.select(untrained("text").alias("s")).collect()} == {0.5}


def slow_simhash(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_all_pairs(spark, no_docs):
    chance = random.Random(5)
    texts = [" ".join(chance.choice("abcdefghijklmnop") * 3 for _ in range(60)) for _ in range(20)]
    texts += [t + " tail" for t in texts] + [t[4:] for t in texts] + [t for _, t, _, _ in ODD if len(t or "") < 1000]
    marks = [slow_simhash(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            root[i] = min(root[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3)
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{marks[i]:016x}", root[i]) for i in range(len(texts))}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_trie_walk_finds_every_near_pair():
    chance = np.random.default_rng(1)
    base = chance.integers(0, 1 << 63, 400, dtype=np.uint64)
    flips = [np.uint64(1) << chance.integers(0, 64, 400).astype(np.uint64) for _ in range(4)]
    leaves = np.unique(np.concatenate([base, base ^ flips[0] ^ flips[1], base ^ flips[1] ^ flips[2] ^ flips[3]]))
    found = {(a, b) for i, j in simhash.walk_pairs(leaves, leaves, 3) for a, b in zip(i.tolist(), j.tolist())}
    near = np.bitwise_count(leaves[:, None] ^ leaves[None]) <= 3
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_simhash_links_near_fingerprints_across_blocks(spark, monkeypatch):
    # Made-up fingerprints: chains of near ones, some of which share their first segment with very many others.
    chance = np.random.default_rng(4)
    base = np.concatenate([chance.integers(0, 1 << 64, 150, dtype=np.uint64),
                           np.uint64(0xABCD << 48) | chance.integers(0, 1 << 48, 150, dtype=np.uint64)])
    steps = [np.bitwise_or.reduce([np.uint64(1) << chance.integers(0, 64, 300).astype(np.uint64) for _ in range(n)]) for n in (1, 2, 3)]
    marks = np.unique(np.concatenate([base, base ^ steps[0], base ^ steps[1], base ^ steps[1] ^ steps[2]]))
    near = np.bitwise_count(marks[:, None] ^ marks[None]) <= 3
    root = np.arange(len(marks))
    while (root != (lower := np.where(near, root[None], len(marks)).min(axis=1))).any():
        root = lower
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(simhash, "BLOCK_LEAVES", 20)
    try:
        distinct = spark.createDataFrame([(int(x),) for x in marks.view(np.int64)], "bits long")
        links = simhash.linked_fingerprints(distinct).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    at = {int(x): i for i, x in enumerate(marks.view(np.int64))}
    forest = simhash.Forest(len(marks))
    for r in links:
        assert root[at[r.bits]] == root[at[r.other]]
        forest.join(np.array([at[r.bits]]), np.array([at[r.other]]))
    assert (forest.root == root).all()


def test_decontamination_forgives_substitutions_and_leaves_others(spark, odd_docs, no_docs):
    item = [f"w{i}" for i in range(20)]
    changed = [*item[:9], "other", *item[10:]]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x y " + ", ".join(item).upper() + " z", None, None), (2, "a b " + " ".join(changed), None, None),
                                  (3, " ".join(item[:6]), None, None), (4, " ".join(reversed(item)), None, None)], SCHEMA)
    rows = {r.doc_id: r for r in decontaminate.benchmark_overlaps(docs.unionByName(odd_docs.withColumn("doc_id", F.col("doc_id") + 10)), benchmark).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].item_id, rows[1].doc_word, rows[1].n_words, rows[1].similarity) == (7, 2, 20, 1.0)
    assert rows[2].similarity == 0.95
    assert decontaminate.benchmark_overlaps(no_docs, benchmark).count() == 0


def test_decontamination_finds_short_passages_however_their_changed_words_lie(spark):
    benchmark = spark.createDataFrame([(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in (12, 15, 16)], "item_id long, text string")
    changes = [(n, gone) for n in (12, 15, 16) for gone in combinations(range(n), n // 5)]
    rows = [(i, "before " + " ".join("other" if at in gone else f"w{n}x{at}" for at in range(n)) + " after")
            for i, (n, gone) in enumerate(changes)]
    got = decontaminate.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, n) for i, (n, _) in enumerate(changes)}
    assert all(r.similarity >= 0.8 and r.n_words >= 12 for r in got)


def test_decontamination_judges_each_run_of_a_diagonal_alone(spark):
    item = [f"w{i}" for i in range(80)]
    docs = [(1, " ".join([*item[:20], *["other"] * 40, *item[60:]])), (2, " ".join(["other"] * 30 + item[30:41] + ["other"] * 39))]
    got = decontaminate.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                                           spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.doc_word, r.item_word, r.n_words, round(r.similarity, 2)) for r in got) == [
        (1, 0, 0, 20, 1.0), (1, 60, 60, 20, 1.0), (2, 29, 29, 12, 0.92)]


def test_seeds_split_each_text_once(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "a b c d e"), (4, "a b c d e f"), (5, "A-b c, d e f g"), (5, "A-b c, d e f g")],
                                  "doc_id long, text string")
    made = decontaminate.seeds(texts, "doc_id")
    assert Counter((r.doc_id, r.place, r._size) for r in made.collect()) == {(4, 0, 6): 2, (5, 0, 7): 4, (5, 1, 7): 4}
    assert made._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_licences_by_line(spark, odd_docs):
    docs = spark.createDataFrame([(1, "Intro\nlicensed under CC BY-NC 4.0\nmore text here", None, None),
                                  (2, "Released under the MIT Licence", None, None), (3, "the MIT campus", None, None)], SCHEMA)
    rows = licenses.license_statements(docs.unionByName(odd_docs), licenses.license_templates(spark)).collect()
    assert [(r.doc_id, r.line, r.license, r.dice) for r in rows] == [(1, 1, "CC-BY-NC-4.0", 1.0)]


def test_licences_in_paragraphs_over_lines_and_as_whole_texts(spark):
    whole = dict(licenses.TEXTS)
    rows = [(1, "This package is free. Released under the MIT License."), (2, "Some code.\nReleased under\nthe MIT License. Enjoy it."),
            (3, "Copyright (c) somebody\n" + whole["MIT"].replace("sublicense, ", "") + "\nint main() {}"),
            (4, "// " + whole["BSD-2-Clause"].strip().replace("\n", "\n// ")), (5, whole["BSD-3-Clause"].strip()),
            (6, "Released under the MIT License. Or: licensed under CC BY 4.0."), (7, "We released it under the terms of the MIT campus")]
    got = licenses.license_statements(spark.createDataFrame(rows, "doc_id long, text string"), licenses.license_templates(spark)).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in got) == [
        (1, 0, "MIT"), (2, 1, "MIT"), (3, 2, "MIT"), (4, 0, "BSD-2-Clause"), (5, 0, "BSD-3-Clause"), (6, 0, "CC-BY-4.0"), (6, 0, "MIT")]


def test_many_licences_in_one_text_take_seconds(spark):
    n = 20_000
    docs = spark.createDataFrame([(1, "Released under the MIT License.\nand other words beside it\n" * n)], "doc_id long, text string")
    begin = time.monotonic()
    found = licenses.license_statements(docs, licenses.license_templates(spark))
    assert found.where("license = 'MIT' AND line % 2 = 0").select("line").distinct().count() == n
    assert time.monotonic() - begin < 90


def test_page_text_drops_furniture_and_lines_shared_with_the_nearest_page(spark):
    # Made-up pages without an article element, so that only the comparison tells their frame from their text.
    page = "<div>Our site</div><nav>menu</nav><p>Story {0} &amp; more<p class='ad'>buy</p><div>Imprint</div>"
    rows = [(i, f"http://a.example/x/{i}", page.format(i)) for i in range(3)]
    rows += [(10, None, None), (11, "http://b.example/", "<article><h1>T</h1><p>a\n b</article><footer>f"), (12, "http://c.example/", "<p>alone")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "Story 0 & more", 1: "Story 1 & more", 2: "Story 2 & more", 10: "", 11: "T\na b", 12: "alone"}


def test_every_page_is_compared_with_its_nearest_whole(spark):
    # Made-up pages: the first two hold no text outside their articles, and only the third leaves the imprint unmarked.
    article = "<nav><p>Home<p>{0}</nav><article><p>Story {0}<p>Same</article>"
    rows = [(1, "http://a.example/x/1", article.format(1)), (2, "http://a.example/x/2", article.format(2) + "<footer>Imprint</footer>"),
            (3, "http://a.example/x/3", "<p>Story 3</p><div>Imprint</div>"), (4, "http://b.example/", article.format(4))]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_shared) for r in got) == [
        (1, "Story 1\nSame", 1), (2, "Story 2\nSame", 1), (3, "Story 3", 1), (4, "Story 4\nSame", 0)]


def test_page_text_survives_copies_of_the_page(spark):
    # Made-up pages: two copies at neighbouring paths, a page stored twice, and one that is alone with its copy.
    page = "<div>Our site</div><p>Story {0}</p>"
    rows = [(1, "http://a.example/x/1", page.format(1)), (2, "http://a.example/x/2", page.format(1)),
            (3, "http://a.example/x/3", page.format(3)), (3, "http://a.example/x/3", page.format(3)),
            (4, "http://b.example/1", "<p>alone"), (5, "http://b.example/2", "<p>alone")]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [
        (1, "Story 1"), (2, "Story 1"), (3, "Story 3"), (3, "Story 3"), (4, "alone"), (5, "alone")]


def test_layout_classes_do_not_remove_the_article():
    article = "<article><p>Story</article>"
    for wrapper in ("div class='content has-sidebar'", "div id=page class='with-navbar'", "div class=sidebar", "form id=all"):
        name = wrapper.split()[0]
        assert html_text.text_lines(f"<{wrapper}>{article}</{name}><div class='site-footer'>Imprint</div>") == [("Story", True)]
    assert html_text.text_lines(f"{article}<div class=comments><article>Reply</article></div>") == [("Story", True)]


def slow_common(one, other):
    longest = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i, a in enumerate(one):
        for j, b in enumerate(other):
            longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
    return longest[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    chance = random.Random(2)
    for size in [0, 1, 2, 5, 12, 40] * 40:
        one, other = ([chance.choice("abcdefgh"[:chance.randint(1, 8)]) for _ in range(chance.randint(0, size))] for _ in range(2))
        kept = [line for line, shared in zip(one, html_text.shared_lines(one, other)) if shared]
        rest = iter(other)
        assert all(line in rest for line in kept) and len(kept) == slow_common(one, other)


def test_broken_and_very_long_pages_take_seconds():
    # Made-up broken markup; each page has about a megabyte, so a search that starts again at every tag would take hours.
    n = 1 << 20
    pages = ["<a " * (n // 3), '<a "' * (n // 4), "<a '\"" * (n // 5), "<!" * (n // 2), "<div>" * (n // 5), "</i></div>" * (n // 10),
             "<div>" * (n // 12) + "</ul>" * (n // 12), "<article>" * (n // 9), "<a<" * (n // 3), '<p class="' * (n // 10)]
    begin = time.monotonic()
    for page in pages:
        assert html_text.text_lines(f"<p>Story</p>{page}")[0][0] == "Story"
    one = [f"line {i}" for i in range(50_000)]
    other = one[25_000:] + one[:25_000]
    assert html_text.shared_lines(one, other).sum() == 25_000
    assert time.monotonic() - begin < 120


def test_references_end_where_tags_begin():
    assert html_text.text_lines("<p>AT&#38<b>5</b>; &amp;amp; &lt;p&gt;</p>") == [("AT&5; &amp; <p>", False)]
    assert html_text.text_lines("<p title='a>b'>One<p class=\"x>Two</p><p>Three") == [("One", False), ("Two", False), ("Three", False)]


def test_pipeline_keeps_one_row_of_each_group_whatever_its_id(spark, tmp_path):
    chance = random.Random(9)
    one, two, three, leak = (" ".join(f"{name}{chance.randrange(10**6)}" for _ in range(60)) for name in "abcd")
    rows = [(1, one), (1, one), (None, two), (None, two), (2, one), (2, three), (3, leak), (3, "a text of its own"), (None, leak + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, one), (None, two), (2, three), (3, leak), (3, "a text of its own")])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == Counter((i, t) for i, t in rows if leak not in t)


def test_window_entropy_matches_counts():
    data = np.frombuffer(b"some words, other words; " * 8 + b"z" * 100, np.uint8)
    for i, level in enumerate(fingerprints.entropy_levels(data)):
        counts = Counter(data[i:i + 64].tolist()).values()
        assert abs(level - -sum(n / 64 * log2(n / 64) for n in counts) / 6 * 768) <= 1.01


def test_rarity_does_not_depend_on_how_the_table_is_split(spark):
    chance = random.Random(6)
    texts = ["".join(chance.choice("abcdefghijkl ") for _ in range(chance.randint(0, 200))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert (fingerprints.corpus_rarity(docs.repartition(16)) == fingerprints.corpus_rarity(docs.coalesce(1))).all()
    windows = [t[i:i + 64].encode() for t in texts for i in range(len(t) - 63)]
    counts = Counter(int(fingerprints.entropy_levels(np.frombuffer(w, np.uint8))[0]) for w in windows)
    order = sorted(range(fingerprints.ENTROPY_LEVELS), key=lambda level: (counts[level], level))
    assert np.argsort(fingerprints.corpus_rarity(docs)).tolist() == order


def test_fingerprints_of_edits_and_next_documents(spark, odd_docs, no_docs):
    rarity = fingerprints.corpus_rarity(odd_docs)
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(odd_docs, rarity).collect()}
    texts = {i: t or "" for i, t, _, _ in ODD}
    assert set(got) == set(texts)
    for i, text in texts.items():
        following, half = texts[i - 1 if i > 1 else 8], len(text) // 2
        assert got[i].edited == text[:len(text) - half] + following[:half]
    assert got[5].fingerprint == got[6].fingerprint and got[6].near_next == 1 and got[1].fingerprint == ""
    assert fingerprints.fingerprint_documents(no_docs, rarity).count() == 0


def awkward_texts():
    chance = random.Random(1)
    parts = ["a", "the", ".", " ", "  ", "\n", "\t", "é", "　", "▁", "<s>", "中", "23", "'s", "\x1c", "🙂", "<|endoftext|>", "\r\n", "\0"]
    return ["", None] + ["".join(chance.choice(parts) for _ in range(chance.randint(1, 14))) for _ in range(3000)]


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    file, texts = tokenizer_file("piece_bpe_32k.model"), awkward_texts()
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


def test_packing_keeps_every_id_once_and_wastes_little(spark, no_docs):
    from tokenizers import Tokenizer

    file, texts = tokenizer_file("byte_bpe_50k.json"), awkward_texts() + ["word other " * 3000]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), file).collect()
    whole, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(bytes(p.ids), "<u4").tolist()
        assert len(whole.setdefault(p.doc_id, [])) == p.start
        whole[p.doc_id] += ids
        filled.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    tokenizer = Tokenizer.from_file(file)
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for spans in filled.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:])) and min(spans)[0] == 0
    assert sum(sum(n for _, n in s) < 1024 for s in filled.values()) <= 1
    assert packing.pack_documents(no_docs, file).count() == 0


def test_subset_sum_is_the_best_possible():
    assert packing.fullest({7: 2, 5: 1, 3: 4}, 20) in ({7: 2, 3: 2}, {5: 1, 3: 5}, {7: 1, 5: 1, 3: 2})
    assert packing.fullest({9: 1}, 5) == {}
    assert sum(k * n for k, n in packing.fullest({6: 3, 4: 1}, 17).items()) == 16


def test_url_rules_and_learnt_templates(spark):
    rows = [(1, "https://WWW.Example.com/en/a?x"), (2, "http://b.example.com/en/"), (3, "http://x.com/"), (4, "http://x.com"),
            (5, "http://notnet/es/1"), (6, "http://a.net/es/1#y"), (7, None), (8, "no scheme"), (9, "http://bad.org/spam/77")]
    labelled = spark.createDataFrame([(f"http://bad.org/spam/{i}", True) for i in range(20)], "url string, blocked boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
           urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), labelled_urls=labelled).collect()}
    assert got == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("b.example.com", "/en/", "example.com/en/", "block"),
        3: ("x.com", "/", "com/", "allow"), 4: ("x.com", "", None, "allow"), 5: ("notnet", "/es/1", None, "allow"),
        6: ("a.net", "/es/1", "net/es/", "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("bad.org", "/spam/77", None, "block")}


def test_url_templates_tell_deep_branches_apart(spark):
    deep = "http://a.org/one/two/three/four/five/"
    good, bad = ([f"{deep}{branch}/{''.join(random.Random(f'{branch}{i}').choices('abcdefgh', k=9))}" for i in range(60)] for branch in ("good", "bad"))
    labelled = spark.createDataFrame([(u, False) for u in good[:40]] + [(u, True) for u in bad[:40]], "url string, blocked boolean")
    pages = spark.createDataFrame(list(enumerate(good[40:] + bad[40:])), "page_id long, url string")
    got = urls.judge_urls(pages, labelled_urls=labelled).collect()
    assert {(r.page_id >= 20, r.verdict, r.template) for r in got} == {
        (False, "allow", "/one/two/three/four/five/good/*"), (True, "block", "/one/two/three/four/five/bad/*")}
    assert urls.judge_urls(pages.limit(0)).count() == 0
