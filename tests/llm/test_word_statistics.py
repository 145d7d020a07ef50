"""Token counts, source divergence and spelling variants against plain versions. All texts are made up for these tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import jobs, source_divergence, spelling_variants, token_counts

DOCS = "doc_id bigint, text string, lang string, source string, n bigint, word string"


def frame(spark, rows):
    """Documents with columns named like those the operators make themselves."""
    return spark.createDataFrame([(i, t, lang, source, 7, "x") for i, (t, lang, source) in enumerate(rows)], DOCS)


# Token counts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_tokenizer_library(spark, tokenizer):
    rng = random.Random(5)
    letters = "aeinrst  \n\t.,'s1é中🎉́ <|>_"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 200))) for _ in range(300)]
    texts += ["", None, "a<|endoftext|>b <|endoftext|>", "it's  we'll\n\n x ", "ab" * 30000, "word " * 300_000, texts[0]]
    docs = frame(spark, [(t, None, None) for t in texts]).unionAll(frame(spark, [("twice", "", "")]))
    found = {(r["doc_id"], r["n_bytes"]): r for r in token_counts.count_tokens(docs, token_counts.read_vocabulary()).collect()}
    for i, text in enumerate(texts):
        tokens = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        row = found[i, len((text or "").encode())]
        assert (row["n_tokens"], row["over_limit"]) == (tokens, tokens > 1024), text and text[:60]
    assert (0, 5) in found
    assert token_counts.count_tokens(docs.limit(0), token_counts.read_vocabulary()).isEmpty()


def test_leftmost_of_equal_pairs_merges_first():
    merges = {(1, 1): (0, 2), (2, 1): (1, 3)}
    assert token_counts.merged_length([1, 1, 1], merges) == 1  # the other order would leave two
    assert token_counts.merged_length([], merges) == 0


# Source divergence


def reference_rows(docs):
    sql = files("cohortlens.llm").joinpath("source_divergence.sql").read_text()
    with duckdb.connect() as con:
        con.register("documents", docs.select("text", "lang", "source").toPandas())
        return sorted(con.execute(sql).fetchall())


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_source_divergence_equals_the_reference_sql(spark, digest_bits):
    rng = random.Random(3)
    words = ["Über", "the", "THE", "end", "été", "a1b", "中文", *("w" + chr(97 + i) + chr(97 + j) for i in range(8) for j in range(9))]
    rows = [
        (" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 30))), rng.choice(["x", "y", None]),
         rng.choice(["s1", "s1", "s2", "s3", None]))
        for _ in range(150)
    ]
    rows += [(None, "x", "empty"), ("", "", "empty"), ("rare words only", "z", "s1"), (None, "z", "s2"), ("alone", "q", "s1"), ("the " * 50000, "x", "s1"), rows[0]]
    docs = frame(spark, rows)
    found = source_divergence.audit_sources(docs, digest_bits=digest_bits)
    assert sorted(tuple(row) for row in found.collect()) == reference_rows(docs)


def test_source_divergence_of_given_documents_equals_the_reference_sql(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    found = sorted(tuple(row) for row in jobs.source_differences(spark, f"{data_root}/odd").collect())
    assert found and found == reference_rows(docs)


def test_no_documents_have_no_sources(spark):
    assert source_divergence.audit_sources(frame(spark, [("a", "b", "c")]).limit(0)).isEmpty()


def test_shares_are_exact_for_counts_beyond_64_bits(spark):
    n, total = 3 * 10**12, 10**13
    share = source_divergence._share(F.lit(n), F.lit(total), F.lit(1))
    assert spark.range(1).select(share).first()[0] == 1 + 10**9 * (n + 1) // (total + 1)
    terms = spark.createDataFrame([("l", [(0, n), (1, 5)])], "lang string, sources array<struct<place int, n bigint>>")
    p, q = 1 + 10**9 * (n + 1) // (total + 1), 1 + 10**9 * 6 // 7
    sums = {(r[1], r[2]): r[3] for r in source_divergence._pair_sums(terms, {"l": [total + 1, 7]}).collect()}
    assert sums == {(0, 0): 0, (1, 1): 0, (0, 1): (p - q) ** 2 // q, (1, 0): (p - q) ** 2 // p}


# Spelling variants


def plain_words(rows):
    """Each occurrence as it is spelt: one in 31 loses a letter."""
    words = Counter()
    for doc_id, text in rows:
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or 0xC0 <= ord(c) <= 0xFF:
                run += c.lower() if c.isascii() else c
            elif run:
                mark = zlib.crc32(f"{doc_id}:{run}".encode())
                at = mark % len(run)
                words[run if mark % 31 else run[:at] + run[at + 1 :]] += 1
                run = ""
    return {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    stems = ["morning", "evening", "Mountain", "fountain", "élégante", "straßenÄ", "aaaaaaaa", "x" * 3000]
    rows = []
    for i in range(400):
        words = rng.choices(stems, weights=[200, 30, 9, 5, 5, 3, 5, 1], k=12)
        for at in range(0, 12, 4):
            spot = rng.randrange(len(words[at]))
            words[at] = words[at][:spot] + rng.choice(["", "a", "n", "né"]) + words[at][spot + rng.randint(0, 1) :]
        rows.append((i, rng.choice([" ", "1", "\n", "中"]).join(words)))
    rows += [(400, None), (401, ""), (402, "morning " * 40000), rows[0]]
    words = plain_words(rows)
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert sum(f is not None for f in form.values()) > 20
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in rows], "doc_id bigint, text string, word string, n int")
    found = {row[0]: tuple(row[1:]) for row in spelling_variants.spelling_variants(docs).collect()}
    assert found == want
    # The same with many small cells, some of them cut in parts.
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", 8)
    found = {row[0]: tuple(row[1:]) for row in spelling_variants.spelling_variants(docs).collect()}
    assert found == want
    assert spelling_variants.spelling_variants(docs.limit(0)).isEmpty()


def test_letter_tree_finds_all_points_in_reach():
    rng = np.random.default_rng(4)
    points = rng.integers(0, 1 << 12, 3000).astype(np.uint64)
    queries = rng.integers(0, 1 << 12, 50).astype(np.uint64)
    for tight in (True, False):
        tree = spelling_variants.LetterTree(points, 10, tight)
        for distance in (0, 1, 2):
            asked, leaves = tree.in_reach(queries, distance)
            reached = {(q, p) for q, leaf in zip(asked, leaves) for p in tree.leaves[leaf]}
            near = np.argwhere(np.bitwise_count(queries[:, None] ^ points) <= distance)
            assert {tuple(pair) for pair in near.tolist()} <= {(int(q), int(p)) for q, p in reached}
        # Equal points share a leaf, so a tree of planes gives each point one place.
        if not tight:
            assert len(tree.in_reach(points, 0)[0]) == len(points)


def test_forms_lead_to_the_last_one(spark):
    forms = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "e")], "word string, form string")
    assert dict(map(tuple, spelling_variants.follow_forms(forms).collect())) == dict.fromkeys("abcdx", "e")


def test_jobs_cover_all_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    counts = jobs.document_token_counts(spark, folder).collect()
    assert sorted((r["doc_id"], r["n_bytes"]) for r in counts) == sorted((i, len((t or "").encode())) for i, t in docs)
    assert {r["word"]: r["n"] for r in jobs.word_variants(spark, folder).collect()} == plain_words(docs)
