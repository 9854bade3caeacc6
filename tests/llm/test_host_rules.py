"""Quality rules against plain counts, and verdicts on made-up hosts."""

from __future__ import annotations

import re
from collections import Counter

from shelfwise.llm import host_rules

BLANK = "\x20\x09-\x0d"


def test_measures_equal_a_plain_count(spark):
    # Made-up texts with odd blanks, symbols and repeats.
    texts = [
        None, "", " \n\t\n", "a", "a b c a b c a b", "x\x0bé  |日本| #1\n\nx\n x\nx\r\nx\nx", "&&& <b> </b> 100%\n" * 3,
        "one two three four\none two three four\nfive", "word " * 5000,
    ]
    rows = [(i, text, "h") for i, text in enumerate(texts)]
    found = host_rules.text_measures(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in found.collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(f"[^{BLANK}]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        lines = [x for x in text.split("\n") if re.search(f"[^{BLANK}]", x)]
        assert r.asDict() == {
            "doc_id": r["doc_id"], "host": "h", "n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall("[#*$%&|<>]", text)), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)})}


def _measures(spark, hosts: dict[str | None, list[dict]]):
    usual = {"n_words": 100, "word_chars": 500, "n_symbols": 0, "n_lines": 10, "n_dup_lines": 0, "n_repeat_words": 0}
    rows = [(host, i, *(usual | odd).values()) for host, docs in hosts.items() for i, odd in enumerate(docs)]
    return spark.createDataFrame(rows, "host string, doc_id long, " + ", ".join(f"{x} long" for x in usual))


def test_hosts_decide_on_doubtful_documents(spark):
    good, short, symbols, lines = {}, {"n_words": 10}, {"n_symbols": 11}, {"n_dup_lines": 4}
    hosts = {
        "good": [good] * 95 + [short, symbols] + [lines] * 3,
        "spam": [short] * 90 + [good] * 10,
        "copying": [lines] * 60 + [good] * 40,
        "small": [short],
        None: [lines, good, short],
    }
    kept = Counter((r["host"], r["kept"]) for r in host_rules.judge_documents(_measures(spark, hosts)).collect())
    assert kept == {
        ("good", True): 98, ("good", False): 2, ("spam", False): 100, ("copying", True): 40, ("copying", False): 60,
        ("small", False): 1, (None, True): 2, (None, False): 1}


def test_small_hosts_are_judged_like_the_usual_one(spark):
    hosts = {"big": [{}] * 90 + [{"n_words": 10}] * 10, "other": [{}] * 180 + [{"n_words": 10}] * 20, "new": [{"n_words": 10}, {}]}
    rates = {r["host"]: r["failed_rate"] for r in host_rules.judge_documents(_measures(spark, hosts)).collect()}
    assert abs(rates["big"] - 0.1) < 0.01 and rates["new"] < 0.2


def test_no_documents_give_no_verdicts(spark):
    assert host_rules.judge_documents(_measures(spark, {})).count() == 0
