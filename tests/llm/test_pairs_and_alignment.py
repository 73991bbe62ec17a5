"""Hard negatives, MinHash near duplicates and token alignment against slow versions on rows made up for these tests."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbitline.llm import alignment, hard_negatives, minhash

DOCS = "doc_id long, text string, component_id string, groups string"  # two columns whose names clash with results
VECTORS = "vec_id long, label int, embedding array<float>, rank string"


def slow_hard_negatives(rows):
    usable = {}
    for vec_id, label, vector, *_ in sorted((r for r in rows if None not in r[:3]), key=lambda r: (r[0], r[1]), reverse=True):
        if all(x is not None and abs(x) < float("inf") for x in vector):
            usable[vec_id] = label, [256 * x // 1 for x in vector]
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 4:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, of) for i, (of, other) in usable.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found |= {(anchor, positive_id, k + 1, i, -positive, -s) for k, (s, i, _) in enumerate(near)}
    return found


def test_hard_negatives_match_every_pair(spark):
    chance = random.Random(2)
    rows = [(i, chance.randrange(3), [chance.choice([-0.5, 0.1, 0.25, 0.7]) for _ in range(12)], "x") for i in range(120)]
    rows += [(200, None, [1.0] * 12, "x"), (204, 1, None, "x"), (None, 1, [1.0] * 12, "x"), (208, 1, [1.0, None], "x"),
             (212, 1, [float("nan")] * 12, "x"), (216, 1, [float("inf")] * 12, "x"), (220, 1, [], "x"), (224, 0, [0.9] * 3, "x"), rows[8]]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 4 == 0).collect()]
    assert len(got) > 100 and Counter(got) == Counter(slow_hard_negatives(rows))


def test_hard_negatives_of_an_empty_table_are_none(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).isEmpty()


def slow_components(docs, words, percent):
    sets = []
    for _, text, *_ in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    ids = [[docs[j][0] for j, h in enumerate(group) if h == g and docs[j][0] is not None] for g in group]
    return Counter((d[0], len(s), min(of, default=None)) for d, s, of in zip(docs, sets, ids))


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80), (2, 50)])
def test_minhash_components_match_all_pairs(spark, words, percent):
    chance = random.Random(words)
    base = [[chance.choice("abcdefghij") * 2 for _ in range(150)] for _ in range(6)]
    docs = []
    for i in range(160):  # copies with a few words changed, so that links form chains
        text = list(chance.choice(base))
        for _ in range(chance.randrange(6)):
            text[chance.randrange(len(text))] = chance.choice("klmnop")
        docs.append((1000 - i, " ".join(text), "x", "x"))
    docs += [(1, None, None, None), (2, "", "x", "x"), (3, " \n", "x", "x"), (4, "Two words", "x", "x"), (5, "two\twords", "x", "x"),
             (6, "one", "x", "x"), (None, "one", "x", "x"), (7, "word " * 30_000, "x", "x"), (8, "word word word word word", "x", "x"),
             (9, docs[3][1], "x", "x"), (9, docs[90][1], "x", "x"), docs[5]]
    got = minhash.near_duplicates(spark.createDataFrame(docs, DOCS), words, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == slow_components(docs, words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_minhash_of_an_empty_table_and_of_unlike_texts(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], DOCS)).isEmpty()
    unlike = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(20)), "", "") for i in range(5)], DOCS)
    assert all(r.kept for r in minhash.near_duplicates(unlike).collect())


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def slow_groups(files, text):
    """Token groups of one whole text by the tokenizers' own libraries."""
    byte_level, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    whole = f" {text}".encode()
    a, b = byte_level.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
    sizes = alignment.token_pair(*files).sizes
    spelt = b"".join(bytes([int(n[1:-1], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()
                     for i in b for n in [pieces.id_to_piece(i)])
    if not text or spelt != whole:
        return []
    groups, ends = [([], [])], [0, 0]
    while a or b:
        side = int(ends[0] > ends[1])
        token = (a, b)[side].pop(0)
        groups[-1][side].append(token)
        ends[side] += int(sizes[side][token])
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


TEXTS = [None, "", " ", "  two  blanks ", "plain words and plain words", "tabs\tand\n\nlines \n end ", "é🙂 ü 漢字かな交じり文", "a▁mark changes",
         "<|endoftext|> and <s> are text", "x" * 700, "0123456789 " * 40, "don't  we'll stop", "nul\0byte", "plain words and plain words"]


@pytest.mark.parametrize("part_bytes, max_broadcast", [(1 << 16, 10 ** 6), (1 << 16, 0), (9, 10 ** 6), (64, 0)])
def test_alignment_matches_whole_texts(spark, tokenizer_files, part_bytes, max_broadcast):
    docs = [(i, text, "x", "x") for i, text in enumerate(TEXTS)] + [(3, "repeated id", "x", "x"), (None, "no id", "x", "x")]
    aligned = {(d[0], d[1]): slow_groups(tokenizer_files, d[1] or "") for d in docs}
    links = {key: [(x, y) for a, b in groups for x in a for y in b] for key, groups in aligned.items()}
    count = Counter(pair for pairs in links.values() for pair in set(pairs))
    most = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    want = Counter((key[0], sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links[key]),
                    ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
                    sum(count[p] == most[p[0]] for p in links[key]), sum(count[p] for p in links[key])) for key, g in aligned.items())
    got = alignment.align_documents(spark.createDataFrame(docs, DOCS), *tokenizer_files, part_bytes, max_broadcast)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert Counter(map(tuple, got.collect())) == want


def test_alignment_of_an_empty_table(spark, tokenizer_files):
    assert alignment.align_documents(spark.createDataFrame([], DOCS), *tokenizer_files).isEmpty()


def test_joining_fragments_is_associative(tokenizer_files):
    pair, piece = alignment.token_pair(*tokenizer_files), " unbelievably interoperable  tokenizations, 12345".encode()
    for cuts in combinations(range(1, len(piece), 5), 2):
        a, b, c = (alignment.fragment(pair, piece, low, high) for low, high in zip([0, *cuts], [*cuts, len(piece)]))
        join = alignment.join_fragments
        assert join(join(a, b), c) == join(a, join(b, c)) == alignment.fragment(pair, piece, 0, len(piece))
