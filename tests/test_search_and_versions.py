"""Searches, keywords, postings by mailbox and model versions against plain Python on the odd tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from hashlib import md5

import pandas as pd
import pytest
from reference_impl import java_bucket, java_split, naive_bayes

from spamdex.operators.bayes import NaiveBayesModel
from spamdex.plans import model_versions
from spamdex.plans.corpus import mail_documents
from spamdex.plans.detection import classify_folder
from spamdex.plans.stored import score_model_folders
from spamdex.sources.model_store import load_model, save_model


def latest(rows) -> dict:
    """Current row of each file with text, by its rule: newest modification, then scan, then text."""
    best = {}
    for row in rows:
        order = (row.modified_at, row.scanned_at, row.text is not None, row.text or "")
        if row.uri not in best or order > best[row.uri][0]:
            best[row.uri] = (order, row)
    return {uri: row for uri, (_, row) in best.items() if row.text is not None}


@pytest.fixture(scope="module")
def scans(odd_dir):
    table = pd.read_parquet(f"{odd_dir}/mail_files.parquet")
    return list(table.astype(object).where(table.notna(), None).itertuples())


@pytest.fixture(scope="module")
def counts(scans):
    return {uri: Counter(w for w in row.text.replace("\n", " ").split(" ") if w) for uri, row in latest(scans).items()}


def test_monthly_models_equal_models_fitted_from_scratch(spark, odd_dir, scans, scratch_dir):
    months = sorted({(r.scanned_at.year, r.scanned_at.month) for r in scans})
    got = {(r.month.year, r.month.month): r for r in model_versions.monthly_model_refresh(spark, odd_dir, scratch_dir + "/m").collect()}
    assert sorted(got) == months
    first = {}
    for r in scans:
        first[r.uri] = min(first.get(r.uri, months[-1]), (r.scanned_at.year, r.scanned_at.month))
    for year, month in months:
        docs = latest(r for r in scans if (r.scanned_at.year, r.scanned_at.month) <= (year, month))
        labels, pi, theta = naive_bayes([(float("spm" in uri), r.text) for uri, r in docs.items()])
        after = (year + month // 12, month % 12 + 1)
        later = latest(r for r in scans if (r.scanned_at.year, r.scanned_at.month) <= after)
        cells = Counter()
        for uri in (u for u in later if first[u] == after):
            buckets = [java_bucket(t) for t in java_split(later[uri].text)]
            scores = [p + sum(row[b] for b in buckets) for p, row in zip(pi, theta)]
            cells["spm" in uri, scores[1] > scores[0]] += 1
        row = got[year, month]
        assert row.n_docs == len(docs)
        assert (row.tp, row.fp, row.fn, row.tn) == (cells[True, True], cells[False, True], cells[True, False], cells[False, False])
        saved = load_model(spark, f"{scratch_dir}/m/{year:04d}-{month:02d}")
        assert saved.labels == labels
        assert saved.theta[0] == pytest.approx(theta[0])


def test_the_better_model_is_saved(spark, small_dir, scratch_dir):
    rows = {r.algorithm: r for r in model_versions.train_and_save_best_model(spark, small_dir, f"{scratch_dir}/best").collect()}
    best = max(("naive_bayes", "logistic"), key=lambda name: rows[name].accuracy)
    assert [name for name, r in rows.items() if r.saved] == [best]
    assert isinstance(load_model(spark, f"{scratch_dir}/best"), NaiveBayesModel) == (best == "naive_bayes")
    digests = [md5(f"42:{r.uri}".encode()).hexdigest() for r in mail_documents(spark, small_dir).collect()]
    n_test = sum(int(d[:8], 16) % 100 >= 70 for d in digests)
    assert all(r.tp + r.fp + r.fn + r.tn == n_test for r in rows.values())


def test_folder_mails_are_classified_with_the_empty_ones(spark, small_dir, scratch_dir):
    # Made-up drop folder.
    for name, text in {"s0/a/one.txt": "hello", "s0/a/em pty+1.txt": "", "s0/a/_no.txt": "", "s0/a/b/no.txt": "", "s0/a/no.TXT": ""}.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write(text)
    found = {r.name.rsplit("/", 1)[1]: r.verdict for r in classify_folder(spark, small_dir, scratch_dir).collect()}
    assert set(found) == {"one.txt", "em pty+1.txt"}
    assert set(found.values()) <= {"SPAM", "HAM"}


def test_a_missing_corpus_is_named(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="no training corpus"):
        classify_folder(spark, f"{scratch_dir}/none", scratch_dir)


def test_model_folders_score_unless_they_are_broken(spark, small_dir, scratch_dir):
    # Made-up models that always say spam, and a folder without parameters.
    save_model(spark, NaiveBayesModel([1.0, 0.0], [0.0, -9.0], [[0.0, 0.0], [0.0, 0.0]], num_features=2), f"{scratch_dir}/good+1")
    os.makedirs(f"{scratch_dir}/broken/metadata")
    with open(f"{scratch_dir}/broken/metadata/part-00000", "w") as file:
        json.dump({"class": "x.LogisticRegressionModel", "version": "1.0", "numFeatures": 2, "numClasses": 2}, file)
    rows = score_model_folders(spark, small_dir, scratch_dir, f"{scratch_dir}/rejected/table").collect()
    assert {(r.model, r.prediction, r.verdict) for r in rows} == {("good+1", 1.0, "SPAM")}
    assert [r.model_id for r in spark.read.parquet(f"{scratch_dir}/rejected/table").collect()] == ["broken"]
