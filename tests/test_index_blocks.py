"""The index in delta-coded blocks decodes to the plain postings."""

import pytest

from spamdex.operators.index import decoded_blocks, delta_blocks, numbered, sharded_index, term_counts
from spamdex.plans.corpus import mail_documents
from spamdex.plans.indexing import delta_coded_index


def postings(rows):
    return sorted((r["uri"], r["word"], r["count"]) for r in rows.collect())


def test_stored_blocks_decode_to_the_postings(spark, odd_dir, scratch_dir):
    blocks = delta_coded_index(spark, odd_dir, f"{scratch_dir}/index")
    docs = mail_documents(spark, odd_dir)
    numbers = spark.read.parquet(f"{scratch_dir}/index/documents")
    in_order = [r.uri for r in numbers.orderBy("doc").collect()]
    assert in_order == sorted(r.uri for r in docs.collect())
    assert {r.doc for r in numbers.collect()} == set(range(len(in_order)))
    assert postings(decoded_blocks(blocks).join(numbers, "doc")) == postings(term_counts(docs))


@pytest.mark.parametrize("range_docs", [7, 1000])
def test_only_the_last_block_of_a_word_is_short(spark, range_docs):
    texts = [(f"{i:03d}", "all" + " third" * (i % 3 == 0) + " all" * (i % 2)) for i in range(100)]
    docs = spark.createDataFrame(texts, "uri string, text string")
    found = delta_blocks(term_counts(docs), numbered(docs), size=10, range_docs=range_docs).collect()
    rows = {(r.word, r.block): (r.doc_gaps, r.counts) for r in found}
    assert rows["all", 3] == ([30] + [1] * 9, [1, 2] * 5)
    assert rows["third", 1] == ([30] + [3] * 9, [1] * 10) and rows["third", 3] == ([90, 3, 3, 3], [1] * 4)
    assert len(rows) == 10 + 4


def test_single_postings_are_moved_once(spark):
    docs = spark.createDataFrame([(f"{i:03d}", "all") for i in range(30)], "uri string, text string")
    blocks = delta_blocks(term_counts(docs), numbered(docs), size=4, range_docs=10)
    # The blocks are cut from stored lists, and no posting gets a rank of its own.
    assert "row_number" not in blocks._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.block, len(r.counts)) for r in blocks.collect()} == {(b, 4) for b in range(7)} | {(7, 2)}


def test_few_words_are_sent_to_the_postings_that_stay_in_place(spark):
    docs = spark.createDataFrame([(f"{i:03d}", "all" + " third" * (i % 3 == 0)) for i in range(30)], "uri string, text string")
    index = sharded_index(term_counts(docs, distinct_docs=True), shard_docs=10)
    assert "BroadcastHashJoin" in index._jdf.queryExecution().sparkPlan().toString()
    assert {(r.word, r.n_docs) for r in index.collect()} == {("all", 30), ("third", 10)}
