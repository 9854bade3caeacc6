"""Operators on text against plain re-computations over small, made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import (
    class_lm, components, decontamination, host_rules, licenses, line_dedup, packing, page_text, repeats, simhash, toxicity,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string"
LONG = " ".join(f"word{i % 97}x{i % 13}" for i in range(400))
# Made-up documents with NULLs, empty texts, copies, close copies and repeated rows.
ROWS = [
    (1, LONG, "en", "a", len(LONG), "x"),
    (2, LONG, "en", "a", len(LONG), "x"),
    (3, LONG.replace("word50x11", "other"), None, "b", None, None),
    (4, None, "en", None, None, None),
    (5, "", "en", "a", 0, None),
    (6, "One short line.\n\nOne short line.\nAnother É line", "fr", "b", 45, None),
    (7, "the quick brown fox jumps over the lazy dog near the old river bank today", "en", "b", 73, None),
    (8, "the quick brown fox jumps over the lazy cat near the old river bank today", "en", "b", 73, None),
    (8, "the quick brown fox jumps over the lazy cat near the old river bank today", "en", "b", 73, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def test_passages_of_100_bytes_stay_only_where_they_start_first(docs):
    got = {(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeats.without_repeats(docs).collect()}
    seen, expected = set(), set()
    for doc_id, text, *_ in dict.fromkeys(ROWS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected.add((doc_id, len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g)))
    assert got == expected


def test_lines_one_word_apart_repeat_the_earliest(docs):
    got = {(r["doc_id"], r["line"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(2, 0), (3, 0), (6, 2), (8, 0)}
    kept = line_dedup.without_repeated_lines(docs)
    assert kept.columns == docs.columns and kept.count() == len(ROWS)
    assert kept.where("doc_id = 6").first()["text"] == "One short line.\n\nAnother É line"


def test_short_lines_repeat_up_to_a_small_word(spark):
    # Made-up lines; those from the second of each group on repeat the first, if marked so.
    lines = [
        ("Posted by admin on 12 March", False), ("Posted by admin on 13 March", True), ("Posted by admin on March", True),
        ("Introduction", False), ("1. Introduction", True), ("Contents", False),
        ("Chapter Introduction", False), ("Chapter Contents", False),
    ]
    rows = [(i, line) for i, (line, _) in enumerate(lines)]
    got = {r["doc_id"] for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i for i, (_, again) in enumerate(lines) if again}


def test_fingerprint_groups_equal_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    marks = {r["doc_id"]: r["bits"] & (2**64 - 1) for r in rows}
    for r in rows:
        reached, queue = set(), [r["doc_id"]]
        while queue:
            at = queue.pop()
            reached.add(at)
            queue += [d for d, m in marks.items() if d not in reached and (m ^ marks[at]).bit_count() <= 3]
        assert r["component_id"] == min(reached)
    assert simhash.one_of_each_group(docs).where("doc_id in (1, 2, 8)").count() == 2


def test_components_of_a_long_path(spark):
    links = spark.range(40).selectExpr("id a", "id + 1 b")
    assert {r["root"] for r in components.connected_components(links).collect()} == {0}


def test_benchmark_passages_are_found_in_blocks_of_any_size(spark, docs):
    items = spark.createDataFrame(
        [(1, " ".join(LONG.split()[100:130])), (2, "lazy dog"), (3, None), (4, "")], "item_id long, text string")
    for block in (20, 1000):
        found = {r["doc_id"]: r for r in decontamination.benchmark_matches(docs, items, block_words=block).collect()}
        assert [tuple(s) for s in found[1]["spans"]] == [(100, 130)] and found[1]["items"] == ["1"]
        assert [tuple(s) for s in found[7]["spans"]] == [(7, 9)] and found[8]["spans"] == []
    kept = {r["doc_id"] for r in decontamination.without_benchmark_passages(docs, items).collect()}
    assert kept == {4, 5, 6, 8}


def test_packing_is_whole_and_meets_the_lower_bound(docs):
    placed = packing.training_sequences(docs, packing.default_tokenizer()).collect()
    assert len(placed) == len(ROWS) and len({r["sequence_id"] for r in placed}) == 2
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 400, 3000)
    place, offset, gaps = packing.best_fit_decreasing(lengths, 512)
    assert (np.bincount(place, lengths) + gaps == 512).all() and (gaps >= 0).all() and offset.max() < 512
    assert packing.sequences_needed(np.bincount(lengths, minlength=513), 512) <= len(gaps)
    assert packing.sequences_needed(np.bincount([300] * 7, minlength=513), 512) == 7


def test_word_tokens_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    with open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8") as file:
        source = file.read()
    text = "It's İstanbul ΣΑΣ é a\tb\x1cc  don't. 3.5, ²½ 日本語, ﬁ ''x ### one### <|endoftext|>. End"
    expected = Tokenizer.from_str(source).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.WordTokens(source)(text), "<u4").tolist() == expected


def test_quality_measures_equal_a_plain_count(docs):
    for r in host_rules.text_measures(docs).collect():
        text = next(x[1] for x in ROWS if x[0] == r["doc_id"]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(covered))


def test_license_phrases_and_notices(spark):
    rows = [(1, "x y. Licensed under CC BY-NC 4.0 today\nAll rights reserved."), (2, "Released under the MIT License."), (3, None)]
    got = {r["doc_id"]: r for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == (2, 4, 10)
    assert (got[1]["labels"], got[2]["labels"], got[3]["labels"]) == ("cc-by,cc-by-nc,reserved", "mit", "")


def test_notices_get_the_label_of_the_license_they_name(spark):
    # Notices made up for the test.
    notices = {
        "Licensed under CC BY 4.0": "cc-by",
        "Released under the Apache License": "",
        "Licensed under the GNU General Public License version 2": "gpl",
        "This work is licensed under the GNU Lesser General Public License version 3": "gpl",
        "Licensed under the Apache License, Version 1.1": "",
        "Licensed under the Apache License, Version 2.0 (the License)": "apache-2.0",
        "This work is licensed under a Creative Commons Attribution 4.0 License": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License": "cc-by-sa",
        "This work is licensed under the GNU General Public License, either version 3 or later": "gpl,gpl-3.0",
    }
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string"))
    assert {list(notices)[r["doc_id"]]: r["labels"] for r in found.collect()} == notices


def test_notices_run_over_line_ends(spark):
    # Notices made up for the test.
    rows = [
        (1, "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided"),
        (2, "Released under\r\nthe MIT\r\nLicense"),
        (3, "Released under the\n\nMIT"),
    ]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["labels"] for r in found.collect()} == {1: "bsd", 2: "mit", 3: ""}


def test_chain_marginals_equal_all_taggings():
    unary, moves = np.array([0.5, -1.0, 2.0, 0.3]), np.array([-0.2, -0.7, 0.4, 0.9])
    total, toxic = 0.0, np.zeros(4)
    for code in range(16):
        tags = [code >> i & 1 for i in range(4)]
        weight = unary @ tags + moves[0] * tags[0] + sum(
            (0, moves[1], moves[2], moves[3])[2 * a + b] for a, b in zip(tags, tags[1:]))
        total += np.exp(weight)
        toxic += np.exp(weight) * np.array(tags)
    got = toxicity.chain_marginals(unary, np.array([4]), moves)[0]
    assert np.allclose(got, toxic / total, atol=1e-5)


def test_class_model_learns_the_alternation(spark):
    # Made-up text in which words of two kinds alternate.
    text = " ".join(f"{'ab'[i % 2]}{i * 7 % 5}" for i in range(600))
    docs = spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id long, text string")
    from pyspark.sql import functions as F

    got = {r["doc_id"]: r for r in class_lm.score_texts(docs, F.lit(True), classes=4).collect()}
    assert got[1]["score"] > got[1]["base_score"] and got[3]["n_tokens"] == 1


def test_class_model_gives_rare_words_a_class(spark, monkeypatch):
    # Made-up text in which words of two kinds alternate, 30% of them rare ones.
    rng = np.random.default_rng(3)
    text = " ".join(f"{'ab'[i % 2]}{rng.integers(5, 35) if rng.random() < 0.3 else rng.integers(5)}" for i in range(6000))
    monkeypatch.setattr(class_lm, "CLUSTERED_WORDS", 10)
    monkeypatch.setattr(class_lm, "FREQUENT_WORDS", 20)
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = class_lm.score_texts(docs, F.lit(True), classes=2).first()
    # Knowing the kind of each word leaves 1.2 digits a word.
    assert got["n_known"] == got["n_tokens"] == 6001 and got["score"] / 6001 > -1.25


def test_class_model_counts_neighbours_within_texts(spark):
    docs = spark.createDataFrame([("a b\tB",), (None,), ("",), ("rare a rare",)], "text string")
    known = {class_lm.END: 0, b"a": 1, b"b": 2}
    pairs = class_lm._pair_counts(docs, known)
    # Row and column 3 are all other words; a NULL and an empty text are an end after an end.
    assert pairs.tolist() == [[2, 1, 0, 1], [0, 0, 1, 1], [1, 0, 1, 0], [1, 1, 0, 0]]
    # "rare" stands beside an end and "a", as words of the class of "b" do here.
    between = np.array([[0.0, 9.0], [9.0, 0.0]])
    classes = class_lm._other_classes(docs, {class_lm.END: 0, b"a": 0, b"b": 1}, between).collect()
    assert [(bytes(r["key"]), r["class"]) for r in classes] == [(b"rare", 1)]


def test_page_text_keeps_the_article_only(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>We use</div>"
            "<article><h1>A &amp; B</h1><p>One\n two<br><p>Three<div class=comments><p>Reader</div></article>"
            "<script>var x='</p>'</script><footer>End</footer>")
    pages = spark.createDataFrame(
        [(1, "http://a.example/1", page), (2, None, None), (3, "odd", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert got == {1: "A & B\nOne two\nThree", 2: "", 3: ""}


def test_names_of_the_layout_do_not_hide_the_main_text(spark):
    # Made-up pages.
    story = "A long story. " * 20
    sources = [
        f"<body class='no-sidebar'><article class='post comments-open'><p>{story}</article></body>",
        f"<body><div class='share-on'><article><p>{story}</article><div class=comments><article>Reader</article></div></div>",
        f"<body><div id='post-7' class='post no-sidebar'><p>{story}</p><div class=comments>Reader</div></div></body>",
        f"<body><article><div class='text social-on'><p>{story}</div><div class=share>Share</div></article></body>",
    ]
    pages = spark.createDataFrame(
        [(i, f"http://{i}.example/", x) for i, x in enumerate(sources)], "page_id long, url string, html string")
    assert {r["text"] for r in page_text.main_text(pages).collect()} == {story.strip()}
