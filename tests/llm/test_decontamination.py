"""Benchmark passages in documents against a comparison of all windows."""

import random
import re

import pytest

from spamdex.llm.decontamination import contaminated_words


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_version(docs, items, window):
    """(doc_id, words, hit words, items) by looking for every window of every item in every text."""
    out = []
    for doc_id, text in docs:
        words, hit, named = words_of(text), set(), set()
        for item_id, item in items:
            wanted = words_of(item)
            size = min(window, len(wanted))
            known = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            found = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in known]
            hit.update(j for i in found for j in range(i, i + size))
            named.update([item_id] if found and item_id is not None else [])
        out.append((doc_id, len(words), len(hit), sorted(named)))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (4, 6), (3, 1)])
def test_hits_match_a_search_for_all_windows(spark, window, gram):
    rng = random.Random(window)

    def prose(n, words=40):
        return "".join(rng.choice(["Wort", "mot", "é", "слово", "w"]) + str(rng.randrange(words)) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    passage = prose(25)
    items = [(i, prose(rng.randrange(1, 40))) for i in range(30)]
    items += [(40 + i, prose(5) + passage + prose(3)) for i in range(5)]  # a passage that several items share
    items += [(50, "w1"), (51, None), (52, ""), (53, "?!"), (None, items[3][1]), (54, items[4][1]), (4, prose(12)), (55, "a b a b a b a b a b a b")]
    docs = [(i, prose(30) + (rng.choice(items)[1] or "").upper() + prose(20) if i % 3 else prose(60, 2)) for i in range(30)]
    docs += [(100, passage * 3), (101, passage[:40]), (102, None), (103, " "), (104, "a b " * 400), (104, "A,b" * 90), (None, passage)]
    table = spark.createDataFrame([(i, t, 1, "own") for i, t in docs], "doc_id long, text string, n_hit int, print string")
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, size int")
    found = contaminated_words(table, bench, window, gram).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in found], key=repr) == plain_version(docs, items, window)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert contaminated_words(docs.limit(0), bench).isEmpty()
    assert [tuple(r) for r in contaminated_words(docs, bench.limit(0)).collect()] == [(1, 2, 0, [])]
