"""Naive Bayes and logistic regression against plain-Python statements of their rules."""

from __future__ import annotations

import math

import pytest
from reference_impl import java_bucket, java_split, logistic_gd, naive_bayes
from pyspark.sql import functions as F

from spamdex.operators.bayes import fit_naive_bayes
from spamdex.operators.features import bucket_pairs
from spamdex.operators.logistic import fit_logistic_gd
from spamdex.plans.corpus import score_messages

# Made-up mails: spam-like and ham-like words, an empty text, one with only
# spaces, repeated tokens and an astral character.
MAILS = [
    (1.0, "Subject: free money\n\nclaim your free prize now"),
    (1.0, "win win win cash \U0001F4B0 today"),
    (1.0, "cheap pills free"),
    (0.0, "Subject: meeting\n\nthe minutes of the meeting are attached"),
    (0.0, "lunch at noon ?"),
    (0.0, ""),
    (0.0, "   "),
    (0.0, "the  report  is  late"),
]


@pytest.fixture(scope="module")
def features(spark):
    docs = spark.createDataFrame([(f"m{i}", y, t) for i, (y, t) in enumerate(MAILS)], "uri string, label double, text string")
    return bucket_pairs(docs, "uri", "text", keys=("label",)).cache()


def test_bucket_pairs_count_every_token(features):
    got = {r["uri"]: {p["bucket"]: p["tf"] for p in r["pairs"]} for r in features.collect()}
    for i, (_, t) in enumerate(MAILS):
        want: dict[int, float] = {}
        for tok in java_split(t):
            want[java_bucket(tok)] = want.get(java_bucket(tok), 0.0) + 1.0
        assert got[f"m{i}"] == want


@pytest.mark.parametrize("smoothing", [1.0, 0.5])
def test_naive_bayes_equals_brute_force(features, smoothing):
    model = fit_naive_bayes(features, smoothing=smoothing)
    labels, pi, theta = naive_bayes(MAILS, smoothing=smoothing)
    assert model.labels == labels
    assert model.pi == pytest.approx(pi, abs=1e-12)
    for got, want in zip(model.theta, theta):
        assert got == pytest.approx(want, abs=1e-12)


def test_naive_bayes_scoring_is_the_argmax(spark, features):
    model = fit_naive_bayes(features)
    labels, pi, theta = naive_bayes(MAILS)
    texts = ["free money now", "the meeting minutes", "", "unseen words only", None]
    msgs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id int, text string")
    got = {r["msg_id"]: (r["prediction"], r["verdict"]) for r in score_messages(msgs, model).collect()}
    for i, t in enumerate(texts):
        if t is None:
            assert got[i] == (None, None)
            continue
        scores = [p + sum(th[java_bucket(tok)] for tok in java_split(t)) for p, th in zip(pi, theta)]
        want = labels[1] if scores[1] > scores[0] else labels[0]
        assert got[i] == (want, "SPAM" if want == 1.0 else "HAM")


def test_one_class_training_predicts_that_class(spark, features):
    model = fit_naive_bayes(features.where(F.col("label") == 0.0))
    msgs = spark.createDataFrame([(1, "free money")], "msg_id int, text string")
    assert score_messages(msgs, model).collect()[0]["prediction"] == 0.0


@pytest.mark.parametrize("task_bytes", [0, 1 << 20])
def test_gradient_descent_equals_brute_force(features, task_bytes):
    steps = 12
    model, losses = fit_logistic_gd(features, num_iterations=steps, record_loss=True, task_bytes=task_bytes)
    rows = [(r["label"], {p["bucket"]: p["tf"] for p in r["pairs"]}) for r in features.collect()]
    want = logistic_gd(rows, 200, steps)
    assert model.weights == pytest.approx(want, abs=1e-9)
    assert len(losses) == steps
    final = sum(math.log1p(math.exp(sum(want[j] * v for j, v in x.items()))) - y * sum(want[j] * v for j, v in x.items()) for y, x in rows) / len(rows)
    final += 0.5 * 0.01 * sum(w * w for w in want)
    assert losses[-1] == pytest.approx(final, abs=1e-9)
    assert losses[-1] < losses[0]


@pytest.mark.parametrize("task_bytes", [0, 1 << 20])
def test_gradient_descent_without_documents_keeps_zero_weights(features, task_bytes):
    model, losses = fit_logistic_gd(features.where("label > 1"), num_iterations=3, task_bytes=task_bytes)
    assert model.weights == [0.0] * 200 and losses == []
