"""The text-corpus operators against plain versions, on small rows built here. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, embedding_dedup, exact_dedup, jobs, line_dedup, main_text, packing, simhash
from cohortlens.operators.components import connected_components

DOCS = "doc_id bigint, text string, id string, _lost string"
TEXTS = [
    "The same line stands here today\nown words of one\nshort",
    "the SAME line stands here today  \nshort\nÄrger und Übermut sind groß",
    "The same line stands here today\nown words of one\nshort", "", None, " \n\t", "word", "WORD",
    "long " * 5000 + "end", "x" * 9000, "x" * 9000 + "y", "X" * 9000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(TEXTS)], DOCS)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def test_main_text_keeps_the_article_and_drops_the_rest(spark):
    page = (
        "<head><title>No</title></head><body><header class=top>Site name <a href=/>Home</a></header><nav><li>One<li>Two</nav>"
        "<div id='cookie-notice'>We use cookies and hope that you like them.</div><article><h1>A &lt;title&gt;</h1>"
        "<p>Fir<b>st</b> line&nbsp;of\n text.<p>Ok.<script>if (a < b) '<p>'</script></article>"
        "<section class=comments><article><p>What a great text, I read it twice.</p></article></section>"
        "<form>Search <input></form><footer>All rights reserved, and so on, for a long time.</footer>"
    )
    pages = spark.createDataFrame(
        [(1, "u", page, 5), (2, None, None, 5), (None, "u", "", 5), (4, "u", "only text", 5), (4, "u", "<![x[ <p", 5)],
        "page_id bigint, url string, html string, text int",
    )
    found = main_text.extract_main_text(pages).collect()
    assert [row["text"] for row in found][:4] == ["A <title> First line of text. Ok.", "", "", "only text"]
    assert all(row["n_chars"] == len(row["text"]) for row in found) and len(found) == 5


def test_links_and_other_attributes_do_not_hide_a_paragraph():
    page = (
        "<body data-overflow='hidden'><nav><a href=/>Home</a></nav><div class='overflow-hidden'>"
        "<p>Critics in many towns liked it, as they did <a href='/wiki/Hidden_Figures' title='Hidden Figures'>one before</a>, for its tone."
        "<p>Readers who want to know more can go to the <a class=related href=x>second part</a> of this long report.</div>"
        "<div><span class=ad>Buy now</span></div><p hidden>These words are never shown to any reader of the page.</p>"
    )
    assert main_text.main_text(page) == (
        "Critics in many towns liked it, as they did one before, for its tone. "
        "Readers who want to know more can go to the second part of this long report."
    )


def test_minimum_cut_equals_the_best_of_all_labellings():
    generator = random.Random(3)
    for _ in range(60):
        n = generator.randint(1, 8)
        costs = [generator.uniform(-3, 3) for _ in range(n)]
        near = [{} for _ in range(n)]
        for i in range(n):
            for j in range(i):
                if generator.random() < 0.5:
                    near[i][j] = near[j][i] = generator.uniform(0, 2)

        def total(labels):
            cut = sum(c for i in range(n) for j, c in edges[i].items() if labels[i] and not labels[j])
            return cut + sum(-c if kept else c for c, kept in zip(costs, labels) if (c < 0) == kept)

        edges = [dict(e) for e in near]
        best = min(total([bool(mask >> i & 1) for i in range(n)]) for mask in range(2**n))
        assert total(main_text.content_side(costs, near)) == pytest.approx(best)


def plain_fingerprint(text, width):
    words = ascii_lower(text).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(max(1, len(words) - width + 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, docs):
    prints = [plain_fingerprint(text, 4) for text in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = min(group[i], group[j])
    found = by_id(simhash.near_duplicate_groups(docs))
    assert [(found[i]["fingerprint"], found[i]["component_id"]) for i in range(len(TEXTS))] == [
        (f"{p:016x}", g) for p, g in zip(prints, group)
    ]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == set(group)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_bit_blocks_find_every_near_pair():
    generator = random.Random(5)
    for matched in (1, 2, 3):
        masks = simhash.bit_blocks(4, matched)
        for _ in range(300):
            a = generator.getrandbits(64)
            b = a ^ sum(1 << bit for bit in generator.sample(range(64), 4))
            assert any(a & mask == b & mask for mask in masks)


def test_dense_fingerprints_form_the_groups_of_all_pairs():
    generator = np.random.default_rng(1)
    values = np.unique(np.concatenate([
        generator.integers(0, 2**63, 300, np.uint64),
        np.uint64(77) ^ (np.uint64(1) << generator.integers(0, 64, (4, 900)).astype(np.uint64)).sum(axis=0, dtype=np.uint64),
    ]))
    found, label = simhash.linked_groups(values, 4), np.arange(len(values))
    for _ in range(12):
        for i, value in enumerate(values):
            near = np.bitwise_count(values ^ value) <= 4
            label[near] = label[near].min()
    assert len(set(zip(found.tolist(), label.tolist()))) == len(set(label.tolist())) == len(set(found.tolist()))


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "left int, right int")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 150)}


@pytest.mark.parametrize("bits", [1 << 17, 1 << 20])
def test_repeated_lines_stay_in_the_first_document_only(docs, bits):
    first = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            first.setdefault(ascii_lower(line).strip(" \t\n\r\x0b\x0c"), i)
    found = by_id(line_dedup.count_repeated_lines(docs, filter_bits=bits))
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line).strip(" \t\n\r\x0b\x0c") for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 10 or first[key] == i]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_exact_groups_keep_the_largest_id(docs):
    found = by_id(exact_dedup.exact_duplicate_groups(docs))
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if ascii_lower(other) == ascii_lower(text)]
        digest = hashlib.sha256(ascii_lower(text).encode()).hexdigest()
        assert found[i][1:] == (max(same), len(same), i == max(same), digest)
    assert exact_dedup.exact_duplicate_groups(docs.limit(0)).count() == 0


def test_coding_equals_the_tokenizer_library_and_round_trips(spark):
    texts = [*TEXTS, "a b c \x1c ½Ⅷ १२ 你好🙂 don't <|endoftext|>", "abc" * 400, "  \n\n  x  "]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    ranks = byte_bpe.read_ranks()
    codec = byte_bpe._codec(ranks, byte_bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    found = by_id(byte_bpe.encode_and_decode(frame, ranks))
    for i, text in enumerate(texts):
        assert found[i]["ids"] == library.encode_ordinary(text or "") and bytes(found[i]["decoded"]) == (text or "").encode()


def test_pieces_are_powers_of_two_and_restore_the_ids(docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, byte_bpe.read_ranks(), longest=64)
    rows = sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["start"]))
    assert all(r["length"] == len(r["ids"]) and r["length"] & (r["length"] - 1) == 0 and r["length"] <= 64 for r in rows)
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        assert [t for r in rows if r["doc_id"] == i for t in r["ids"]] == [*tokenizer.encode(text or "").ids, 1]
    packing.write_length_buckets(pieces, str(tmp_path / "buckets"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "buckets")).count() == len(rows)


def test_pieces_of_equal_length_come_together(spark):
    texts = spark.range(0, 600, 1, 6).select(F.col("id").alias("doc_id"), F.expr("repeat('one more word ', int(id % 37))").alias("text"))
    pieces = packing.pack_documents(texts, byte_bpe.read_ranks(), longest=64)
    found = pieces.select("length", F.spark_partition_id().alias("part")).collect()
    runs = [key for key, _ in itertools.groupby((r["part"], r["length"]) for r in found)]
    lengths = [length for _, length in runs]
    assert sorted(lengths) == [1, 2, 4, 8, 16, 32, 64]


def test_checksums_are_of_the_packed_ids(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pack = packing.pack_documents
    monkeypatch.setattr(packing, "pack_documents", lambda *a, **b: pack(*a, **b).withColumn("ids", F.transform("ids", lambda i: i + 1)))
    found = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in jobs.packed_sequences(spark, str(tmp_path)).collect()}
    pieces = pack(docs, byte_bpe.read_ranks()).collect()
    assert found == {(r["doc_id"], r["start"]): zlib.crc32((np.array(r["ids"]) + 1).astype("<u4")) for r in pieces}


def test_vector_links_equal_all_pairs_in_double(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    generator = np.random.default_rng(2)
    centres = generator.normal(size=(12, 16))
    vectors = [(centres[i % 12] + generator.normal(size=16) * 0.06).tolist() for i in range(150)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, None, []]
    rows = [(i, v, None if i == 9 else i % 2) for i, v in enumerate(vectors)]
    usable = [i for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.float32(vectors[i]).astype(float) / np.linalg.norm(np.float32(vectors[i]).astype(float)) for i in usable}
    links = {i: [j for j in usable if j != i and (i - j) % 2 == 0 and unit[i] @ unit[j] >= 0.98] if i in unit else [] for i, _, _ in rows}
    group = {i: i for i in links}
    for _ in rows:
        for i, near in links.items():
            group[i] = min([group[i], *(group[j] for j in near)])
    found = by_id(embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int")), "vec_id")
    assert {i: tuple(r[1:]) for i, r in found.items()} == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert sum(map(len, links.values())) > 100


LONG = "This paragraph of the article says what happened, to whom, and why it matters to everyone who lives in the town today."


def test_names_of_article_parts_do_not_drop_them():
    for sign in ("id='related-work'", "id=share-of-voters", "class='notice-of-meeting'", "id=comments-on-the-budget",
                 "id=search-for-a-vaccine", "class=related-work"):
        for tag in ("section", "div"):
            page = f"<body><h1>News</h1><p>{LONG}</p><{tag} {sign}><h2>Part</h2><p>{LONG}</p><p>Short one.</p></{tag}></body>"
            assert main_text.main_text(page) == f"News {LONG} Part {LONG} Short one.", sign
        assert main_text.main_text(f"<h2 {sign}>Part</h2><p {sign}>{LONG}</p>") == f"Part {LONG}"
    assert main_text.main_text(f"<h2 id=search>Search</h2><p id=notice>{LONG}</p>") == f"Search {LONG}"


def test_a_page_inside_one_form_keeps_its_article():
    page = (f"<body><form action=/ id=form1><nav><a href=/>Home</a> <a href=/n>News</a></nav><div class=content><h1>News</h1>"
            f"<p>{LONG}</p><p>Short one.</p></div><footer>All rights reserved.</footer></form></body>")
    assert main_text.main_text(page) == f"News {LONG} Short one."
    assert main_text.main_text(f"<form><h1>News</h1><p>{LONG}</p><p>{LONG}</p></form>") == f"News {LONG} {LONG}"
    assert main_text.main_text(f"<p>{LONG}</p><form>Your name <input> Your address <input><button>Send</button></form>") == LONG


def test_comments_notices_and_adverts_still_go():
    for sign in ("id=comments", "class=comment-list", "class='comments-area wide'", "id=disqus_thread", "class=ad", "id=cookie-notice",
                 "class='ad-slot-3'", "role=complementary", "class=related-posts", "class=newsletter-signup"):
        assert main_text.main_text(f"<article><p>{LONG}</p></article><div {sign}><p>Buy this or say that, as you like.</p></div>") == LONG, sign
    assert main_text.main_text(f"<p>{LONG}</p><div id=comments><p>{LONG}</p><p>{LONG}</p></div>") == LONG


def test_time_grows_with_the_length_of_a_page():
    # Deliberately broken pages, made up for this test.
    for part in ("<a ", "<div>", "<b>x", "<div><p>word</b>", '<a ">', '<a b=">', "<option>a", "<p>word", "<form><p>x", "<!--", "</div"):
        times = []
        for size in (50_000, 400_000):
            start = time.process_time()
            main_text.main_text(part * (size // len(part)))
            times.append(time.process_time() - start)
        assert times[1] < 24 * times[0] + 0.5, part  # 64 times if it grew with the square


def test_quoted_values_may_hold_angle_brackets():
    assert main_text.main_text(f"<p title='a > b' data-x=\"1 > 0\">{LONG} <a title='>>'>More.</a></p>") == f"{LONG} More."


def test_long_texts_are_coded_in_slices(monkeypatch):
    for name, size in (("_WORDS_AT_ONCE", 7), ("_WORDS_KEPT", 20), ("_QUERY_WORDS", 3), ("_QUERY_WORK", 60)):
        monkeypatch.setattr(byte_bpe, name, size)
    codec = byte_bpe._Codec(byte_bpe.read_ranks(), byte_bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = ["", "one", " ".join(f"word{i} Übermut{i}" for i in range(60)), "", "two three"]
    for text, (ids, decoded) in zip(texts, codec.round_trip(texts), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(text) and decoded == text.encode()


def test_lines_of_rows_that_share_an_id_and_of_clashing_columns(spark):
    line, other = "a line of more than thirty-two bytes, seen again", "seen by one id only"
    docs = spark.createDataFrame(
        [(1, f"{other}\n{line}", "a"), (1, other, "b"), (2, f"{line}\nown words here", "c"), (None, line, "d")],
        "doc_id int, text string, _lost_lines string")
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r["_lost_lines"]: r["text"] for r in found.collect()} == {"a": f"{other}\n{line}", "b": other, "c": "own words here", "d": line}
