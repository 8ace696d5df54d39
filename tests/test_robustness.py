"""Late, old, odd and numerous inputs: cases in which rows could get lost or go stale."""

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spamdex.operators.bayes import fit_naive_bayes
from spamdex.operators.features import bucket_pairs
from spamdex.operators.index import sharded_index
from spamdex.operators.merge import compact_verdicts, merge_deliveries, read_verdicts
from spamdex.operators.stored_models import score_with_models, usable_models
from spamdex.plans.bayes_jobs import holdout_predictions, nb_threshold_sweep
from spamdex.plans.corpus import score_messages
from spamdex.plans.corpus_checks import class_balance_by_corpus, holdout_split, mailbox_spam_share, random_holdout_split
from spamdex.plans.indexing import write_index_by_corpus
from spamdex.sources.storage import finished_parts
from spamdex.streaming.state import first_per_key

NOW = {"availableNow": True}
START = datetime(2026, 3, 1)
SCANS = "uri string, corpus string, mailbox string, text string, size_bytes long, modified_at timestamp, scanned_at timestamp, scan_id long"


def model_for(spark, scheme):
    # Mails made up for the test.
    mails = spark.createDataFrame([("a", 1.0, "free money free"), ("b", 0.0, "meeting at noon"), ("c", 0.0, "lunch at noon")], "uri string, label double, text string")
    return fit_naive_bayes(bucket_pairs(mails, keys=("label",), scheme=scheme), hash_scheme=scheme)


@pytest.mark.parametrize("scheme", ["java", "murmur3"])
def test_messages_are_hashed_as_the_model_was_trained(spark, scheme):
    messages = spark.createDataFrame([(1, "free free"), (2, "noon meeting"), (3, None)], "msg_id long, text string")
    rows = score_messages(messages, model_for(spark, scheme)).orderBy("msg_id").collect()
    assert [r.verdict for r in rows] == ["SPAM", "HAM", None]


def test_unknown_hash_scheme_is_refused(spark):
    model = model_for(spark, "java")
    model.hash_scheme = "other"
    with pytest.raises(ValueError, match="other"):
        score_messages(spark.createDataFrame([(1, "x")], "msg_id long, text string"), model)


def test_days_may_be_merged_in_any_order(spark, scratch_dir):
    def day(n, ids):
        return spark.createDataFrame([(i, START + timedelta(days=n), f"day {n}") for i in ids], "msg_id long, delivered_at timestamp, text string")

    def score(df):
        return df.withColumn("verdict", F.col("text"))

    path = f"{scratch_dir}/verdicts"
    assert merge_deliveries(spark, path, "2026-03-03", day(2, [1, 2]), score)
    assert merge_deliveries(spark, path, "2026-03-01", day(0, [2, 3]), score)
    assert not merge_deliveries(spark, path, "2026-03-01", day(0, [9]), score)
    assert merge_deliveries(spark, path, "2026-03-01, late rows", day(0, [3]), score)

    def rows():
        return {r.msg_id: (r.verdict, r.n_deliveries) for r in read_verdicts(spark, path).collect()}

    assert rows() == {1: ("day 2", 1), 2: ("day 0", 2), 3: ("day 0", 2)}
    assert compact_verdicts(spark, path, fan=3) == 1 and len(finished_parts(spark, path)) == 1
    assert not merge_deliveries(spark, path, "2026-03-01", day(0, [9]), score)
    assert rows() == {1: ("day 2", 1), 2: ("day 0", 2), 3: ("day 0", 2)}


def test_any_number_of_stored_models_is_scored(spark):
    kinds = "model_id long, model_class string, num_features long, num_classes long, logistic struct<weights: array<double>, intercept: double, threshold: double>, bayes struct<labels: array<double>, pi: array<double>, theta: array<array<double>>, model_type: string>"
    models = [(i, "x.LogisticRegressionModel", 1 + i, 2, ([1.0] * (1 + i), -1.5, 0.5), None) for i in range(60)]
    models.append((99, "x.NaiveBayesModel", 2, 2, None, ([1.0, 0.0], [0.0, -1.0], [[0.0, 0.0], [0.0, 0.0]], None)))
    models.append((100, "x.LogisticRegressionModel", 3, 2, ([1.0], 0.0, 0.5), None))
    table = usable_models(spark.createDataFrame(models, kinds))
    messages = spark.createDataFrame([(1, "one two"), (2, "one")], "msg_id long, text string")
    rows = score_with_models(messages, table).collect()
    assert len(rows) == 2 * 61
    assert {(r.msg_id, r.prediction) for r in rows if r.model_id != 99} == {(1, 1.0), (2, 0.0)}
    assert {r.prediction for r in rows if r.model_id == 99} == {1.0}


def test_messages_are_read_once_for_all_stored_models(spark):
    model = (1, "x.LogisticRegressionModel", 1, 2, ([1.0], 0.0, 0.5), None)
    kinds = "model_id long, model_class string, num_features long, num_classes long, logistic struct<weights: array<double>, intercept: double, threshold: double>, bayes struct<labels: array<double>, pi: array<double>, theta: array<array<double>>, model_type: string>"
    scored = score_with_models(spark.createDataFrame([(1, "one")], "msg_id long, text string"), spark.createDataFrame([model], kinds))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" in plan


def scans(spark, rows):
    rows = [(u, c, "m", t, 1, START + timedelta(days=d), START + timedelta(days=d), d) for u, c, t, d in rows]
    return spark.createDataFrame(rows, SCANS)


def test_corpus_names_stay_text_and_keys_match(spark, scratch_dir):
    scans(spark, [("a/spm1", "007", "x y", 0), ("b", "2024", "x", 0), ("c", "2024", "z", 0), ("c", "2024", None, 1)]).write.parquet(f"{scratch_dir}/mail_files.parquet")
    index = write_index_by_corpus(spark, scratch_dir, f"{scratch_dir}/index")
    assert {(r.corpus, r.word) for r in index.collect()} == {("007", "x"), ("007", "y"), ("2024", "x")}
    assert {tuple(r) for r in class_balance_by_corpus(spark, scratch_dir).collect()} == {("007", 1, 1, 0), ("2024", 1, 0, 1)}
    assert [tuple(r) for r in mailbox_spam_share(spark, scratch_dir).collect()] == [("m", 2, 1, 0.5)]
    for split in (holdout_split, random_holdout_split, class_balance_by_corpus, mailbox_spam_share):
        table = split(spark, scratch_dir)
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "max(struct(modified_at" in plan and ", text, text" not in plan
    assert {r.uri for r in holdout_split(spark, scratch_dir).collect()} == {"a/spm1", "b"}


def test_shards_of_a_word_make_up_its_postings(spark):
    rows = [(f"doc{i}", "the", i + 1) for i in range(600)] + [("doc1", "rare", 2)]
    shards = sharded_index(spark.createDataFrame(rows, "uri string, word string, count long")).collect()
    common = [s for s in shards if s.word == "the"]
    assert {s.shard for s in common} == {0, 1, 2} and {s.n_docs for s in common} == {600}
    assert sum(len(s.postings) for s in common) == 600
    assert {d: n for s in common for d, n in s.postings.items()} == {d: n for d, w, n in rows if w == "the"}
    assert [(s.shard, s.postings, s.n_docs) for s in shards if s.word == "rare"] == [(0, {"doc1": 2}, 1)]


def test_threshold_sweep_counts_the_holdout(spark, small_dir):
    mails = [(r.label == 1.0, r.margin) for r in holdout_predictions(spark, small_dir).collect()]
    for r in nb_threshold_sweep(spark, small_dir).collect():
        said = [(spam, margin > r.threshold) for spam, margin in mails]
        assert (r.tp, r.fp, r.fn, r.tn) == tuple(said.count(x) for x in ((True, True), (False, True), (True, False), (False, False)))
        assert r.precision == (r.tp / (r.tp + r.fp) if r.tp + r.fp else None)


def test_first_rows_of_keys_are_kept_without_a_call_per_key(spark, scratch_dir):
    source, target = f"{scratch_dir}/source", f"{scratch_dir}/target"
    batches = [[(1, 5, "later"), (1, 3, "first"), (None, 2, "no key"), (2, 9, "only")], [(1, 1, "too late"), (None, 1, "again"), (3, 4, "new")]]
    for rows in batches:
        spark.createDataFrame(rows, "id long, at long, text string").write.mode("append").parquet(source)
        stream = spark.readStream.schema("id long, at long, text string").parquet(source)
        writer = first_per_key(stream, "id", "at").writeStream.option("checkpointLocation", f"{scratch_dir}/checkpoint")
        query = writer.trigger(availableNow=True).start(target, format="parquet")
        query.awaitTermination()
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["dedupe"]
    assert {(r.id, r.text) for r in spark.read.parquet(target).collect()} == {(1, "first"), (None, "no key"), (2, "only"), (3, "new")}
    assert spark.read.parquet(target).count() == 4
