"""Training classifiers by code, with a caller's estimator and on full feature rows, against plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.ml.classification import LogisticRegression
from reference_impl import java_bucket, java_split, naive_bayes

from spamdex.plans.bayes_jobs import nb_model
from spamdex.plans.corpus import feature_table, inbound_messages, labelled_features, mail_documents, train_detector
from spamdex.plans.detection import custom_estimator, train_classifier_by_code
from spamdex.plans.features import training_set
from spamdex.plans.logistic_jobs import lr_weights, train_logistic


def test_training_rows_hold_label_and_counts(spark, odd_dir):
    texts = {r.uri: r.text for r in mail_documents(spark, odd_dir).collect()}
    rows = {r.uri: (r.label, list(r.features)) for r in training_set(spark, odd_dir).collect()}
    assert rows.keys() == texts.keys()
    for uri, text in texts.items():
        counts = Counter(map(java_bucket, java_split(text)))
        assert rows[uri] == (float("spm" in uri), [float(counts[j]) for j in range(200)])


def test_code_one_is_naive_bayes_and_others_logistic(spark, small_dir):
    found = {(r.code, r.bucket): (r.algorithm, r.weight) for r in train_classifier_by_code(spark, small_dir, (1, 7)).collect()}
    bayes = {(r.label, r.bucket): r.log_likelihood for r in nb_model(spark, small_dir).collect()}
    logistic = {r.bucket: r.weight for r in lr_weights(spark, small_dir).collect()}
    assert len(found) == 400
    for j in range(200):
        assert found[1, j] == ("naive_bayes", pytest.approx(bayes[1.0, j] - bayes[0.0, j]))
        assert found[7, j] == ("logistic", pytest.approx(logistic[j], abs=1e-6))


def test_own_estimators_see_the_counts(spark, odd_dir):
    texts = {r.uri: r.text for r in mail_documents(spark, odd_dir).collect()}
    train = [(r.label, texts[r.uri]) for r in labelled_features(spark, odd_dir).where("split = 'train'").collect()]
    labels, pi, theta = naive_bayes(train, smoothing=0.5)
    found = {r.msg_id: (r.prediction, r.verdict) for r in custom_estimator(spark, odd_dir).collect()}
    messages = inbound_messages(spark, odd_dir).collect()
    assert found.keys() == {r.msg_id for r in messages}
    for r in messages:
        if r.text is None:
            assert found[r.msg_id] == (None, None)
            continue
        scores = [p + sum(t[java_bucket(w)] for w in java_split(r.text)) for p, t in zip(pi, theta, strict=True)]
        if abs(scores[0] - scores[1]) > 1e-6:
            said = labels[scores.index(max(scores))]
            assert found[r.msg_id] == (said, "SPAM" if said else "HAM")


def test_wide_features_fit(spark, small_dir):
    found = custom_estimator(spark, small_dir, LogisticRegression(maxIter=3), num_features=1 << 18)
    assert {r.verdict for r in found.collect()} <= {"SPAM", "HAM", None}


def test_training_jobs_share_one_table_without_exchanges(spark, small_dir):
    table = feature_table(spark, small_dir, buckets=4)
    assert train_detector(spark, small_dir, features=table).theta == train_detector(spark, small_dir).theta
    stored, fresh = (train_logistic(spark, small_dir, features=t)[0].weights for t in (table, None))
    assert stored == pytest.approx(fresh, abs=1e-6)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = table.join(table.groupBy("uri").count(), "uri")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joined.count() == table.count()
