"""Tokenizers, the Java-compatible token hash and the index text form."""

from __future__ import annotations

from collections import Counter

import pytest
from reference_impl import index_words, java_hash, java_split
from pyspark.sql import functions as F

from spamdex.functions.hashing import java_bucket, java_string_hash, java_token_hashes
from spamdex.functions.tokens import classifier_tokens, index_tokens
from spamdex.operators.features import bucket_pairs
from spamdex.operators.index import inverted_index, term_counts

# Made-up texts covering the tokenizer's edge cases: empty, only spaces,
# leading/double/trailing spaces, CR, tabs, LF runs, astral and zero-width
# characters, upper case.
ODD_TEXTS = [
    "",
    "   ",
    " lead",
    "a  b",
    "trail  ",
    "Subject: hi\n\nbody line\r\nnext\tcol",
    "\n\n",
    "emoji \U0001F600 and ​ zero",
    "UPPER lower Upper",
    "￿ \U00010000",
    "x",
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)] + [(99, None)], "id int, text string")


def test_index_and_classifier_tokens_follow_java_split(texts):
    got = {
        r["id"]: (r["i"], r["c"])
        for r in texts.select("id", index_tokens(F.col("text")).alias("i"), classifier_tokens(F.col("text")).alias("c")).collect()
    }
    for i, t in enumerate(ODD_TEXTS):
        assert got[i] == (index_words(t), java_split(t)), repr(t)
    assert got[99] == (None, None)


def test_java_string_hash_matches_string_hashcode(spark):
    words = sorted({w for t in ODD_TEXTS for w in java_split(t)} | {"free", "money", "a" * 300, "\U0001F600\U0001F600"})
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: (r["h"], r["b"]) for r in df.select("w", java_string_hash(F.col("w")).alias("h"), java_bucket(F.col("w"), 200).alias("b")).collect()}
    for w in words:
        assert got[w] == (java_hash(w), java_hash(w) % 200), repr(w)


def test_whole_texts_are_hashed_token_by_token(spark, texts):
    want = {i: [java_hash(w) for w in java_split(t)] for i, t in enumerate(ODD_TEXTS)} | {99: None}
    assert {r["id"]: r["h"] for r in texts.select("id", java_token_hashes(F.col("text")).alias("h")).collect()} == want
    # A text longer than the portion that is hashed at once.
    long = " ".join(["free money \U0001F600"] * 100_000)
    hashes = spark.createDataFrame([(long,), ("x",)], "text string").coalesce(1).select(java_token_hashes(F.col("text")).alias("h")).collect()
    assert [r["h"] for r in hashes] == [[java_hash(w) for w in ("free", "money", "\U0001F600")] * 100_000, [java_hash("x")]]


def test_buckets_are_counted_inside_each_row(texts):
    pairs = bucket_pairs(texts, "id", distinct_docs=True)
    want = {i: Counter(java_hash(w) % 200 for w in java_split(t)) for i, t in enumerate(ODD_TEXTS)} | {99: Counter()}
    got = {r["id"]: ([tuple(p) for p in r["pairs"]], r["n_tokens"]) for r in pairs.collect()}
    assert got == {i: (sorted(c.items()), sum(c.values())) for i, c in want.items()}
    # No table of all documents' buckets is kept in memory or moved.
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
    twice = {r["id"]: r["n_tokens"] for r in bucket_pairs(texts.union(texts), "id").collect()}
    assert twice == {i: 2 * sum(c.values()) for i, c in want.items()}


def test_term_counts_and_index_equal_brute_force(texts):
    docs = texts.where(F.col("text").isNotNull()).withColumnRenamed("id", "uri")
    got = {(r["uri"], r["word"]): r["count"] for r in term_counts(docs).collect()}
    want = {(i, w): n for i, t in enumerate(ODD_TEXTS) for w, n in Counter(index_words(t)).items()}
    assert got == want
    index = {r["word"]: (dict(r["postings"]), r["n_docs"], r["n_occurrences"]) for r in inverted_index(term_counts(docs)).collect()}
    for word, (postings, n_docs, n_occ) in index.items():
        assert postings == {i: n for (i, w), n in want.items() if w == word}
        assert n_docs == len(postings) and n_occ == sum(postings.values())


def test_words_are_counted_inside_each_row(spark):
    docs = spark.createDataFrame([("a", "x y x  x"), ("b", ""), ("c", " "), ("d", None), ("e", "y\nx")], "uri string, text string")
    counts = term_counts(docs, distinct_docs=True)
    want = [("a", "", 1), ("a", "x", 3), ("a", "y", 1), ("b", "", 1), ("e", "x", 1), ("e", "y", 1)]
    assert sorted(tuple(r) for r in counts.collect()) == want
    # No table of all counts is kept in memory or moved.
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
    twice = term_counts(docs.union(docs))
    assert sorted(tuple(r) for r in twice.collect()) == [(uri, word, 2 * n) for uri, word, n in want]
