"""Folder reads, merges into stored tables, stored models and saved models."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spamdex.operators.bayes import fit_naive_bayes
from spamdex.operators.features import bucket_pairs
from spamdex.operators.merge import (
    compact_index,
    index_history,
    index_scan_batch,
    index_scan_days,
    merge_deliveries,
    read_index_postings,
    read_verdicts,
)
from spamdex.operators.index import term_counts
from spamdex.operators.logistic import fit_logistic_gd
from spamdex.operators.stored_models import score_with_models, usable_models, validity
from spamdex.operators.versions import current_documents
from spamdex.plans.corpus import score_messages
from spamdex.sources.model_store import load_model, read_model_folders, save_model
from spamdex.sources.storage import finished_parts, part_folder, write_part
from spamdex.sources.tables import read_table


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _postings(df):
    return sorted((r["uri"], r["word"], r["count"]) for r in df.select("uri", "word", "count").collect())


def test_incremental_index_update_equals_rebuild(spark, odd_dir, scratch_dir):
    rows = read_table(spark, odd_dir, "mail_files")
    cut = rows.select(F.percentile_approx(F.unix_micros("scanned_at"), 0.5)).collect()[0][0]
    before = rows.where(F.unix_micros("scanned_at") < cut)
    after = rows.where(F.unix_micros("scanned_at") >= cut)
    want = _postings(term_counts(current_documents(rows)))
    for order in ("forward", "backward"):
        state = f"{scratch_dir}/{order}"
        for name, batch in [("early", before), ("late", after)][:: 1 if order == "forward" else -1]:
            assert index_scan_batch(spark, state, name, batch)
        assert not index_scan_batch(spark, state, "early", after)
        assert _postings(read_index_postings(spark, state)) == want


def test_daily_batches_are_compacted_without_loss(spark, scratch_dir):
    # Made-up scans: (day, uri, modified on day, text); day 3 brings an old version late and day 5 empties a file.
    scans = [
        (0, "a", 0, "x y y"), (0, "b", 0, "x"), (1, "a", 1, "x y"), (2, "a", 1, "x y"), (2, "c", 2, "z z"), (3, "a", 0, "late"),
        (4, "b", 4, "x w"), (4, "b", 4, "x w"), (5, "c", 5, None), (6, "c", 6, "z z"), (7, "d", 7, "   "),
    ]
    start = datetime(2026, 1, 30)
    rows = [(uri, start + timedelta(days=m), start + timedelta(days=d), text) for d, uri, m, text in scans]
    table = spark.createDataFrame(rows, "uri string, modified_at timestamp, scanned_at timestamp, text string").cache()

    history, before = [], Counter()
    for day in range(8):
        newest = {}
        for d, uri, m, text in scans:
            if d <= day:
                newest[uri] = max(newest.get(uri, (m, d, text)), (m, d, text), key=lambda v: v[:2])
        now = Counter((uri, w, n) for uri, (*_, text) in newest.items() if text and text.strip() for w, n in Counter(text.split()).items())
        history.append(((start + timedelta(days=day)).date(), (now - before).total(), (before - now).total(), now.total()))
        before = now

    for size in (1, 3):  # days that are added at once
        path = f"{scratch_dir}/by-{size}"
        for first in range(0, 8, size):
            batch = table.where(F.datediff("scanned_at", F.lit(start.date())).between(first, first + size - 1))
            assert index_scan_days(spark, path, f"from-{first}", batch)
            if first == 3:  # a compaction that broke off before its last write
                spark.createDataFrame([("from-0",)], "value string").write.text(f"{path}/versions/merged-1-cut/_replaced")
                os.makedirs(f"{path}/versions/merged-1-cut/unfinished")
            compact_index(spark, path, fan=2)
        assert len(finished_parts(spark, f"{path}/versions")) <= 2
        assert not index_scan_days(spark, path, "from-0", table)
        assert _postings(read_index_postings(spark, path)) == sorted(before)
        assert sorted(tuple(r) for r in index_history(spark, path).collect()) == history
        merged = [part_folder(spark, f"{path}/postings", n) for n in finished_parts(spark, f"{path}/versions") if n.startswith("merged-")]
        assert "late" not in {r.word for r in spark.read.parquet(*merged).collect()}


def test_postings_stay_in_place_when_few_files_changed(spark, scratch_dir):
    # Made-up scans of 3,000 files, one of them scanned again.
    start = datetime(2026, 1, 30)
    rows = spark.range(3000).select(F.md5(F.col("id").cast("string")).alias("uri"), F.lit(start).alias("modified_at"), F.lit(start).alias("scanned_at"), F.lit("x y").alias("text"))
    later = rows.limit(1).select("uri", *[F.lit(start + timedelta(days=1)).alias(c) for c in ("modified_at", "scanned_at")], F.lit("x z z").alias("text"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the versions of all files
    try:
        assert index_scan_batch(spark, scratch_dir, "first", rows) and index_scan_batch(spark, scratch_dir, "later", later)
        index = read_index_postings(spark, scratch_dir)
        plan = index._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert Counter((r["word"], r["count"]) for r in index.collect()) == {("x", 1): 3000, ("y", 1): 2999, ("z", 2): 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_versions_are_compared_without_moving_their_postings(spark, scratch_dir, monkeypatch):
    # Made-up scans: one file changes, the other is new.
    start = datetime(2026, 1, 30)
    rows = [("a", start + timedelta(days=d), start + timedelta(days=d), t) for d, t in enumerate(["x y", "x x y", None, "y"])] + [("b", start, start, "x")]
    table = spark.createDataFrame(rows, "uri string, modified_at timestamp, scanned_at timestamp, text string")
    plans = []

    def write(df, path, part):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        write_part(df, path, part)

    monkeypatch.setattr("spamdex.operators.merge.write_part", write)
    assert index_scan_days(spark, scratch_dir, "all", table)
    assert "Window" in plans[0] and not [line for line in plans[0].splitlines() if "Window" in line and "word" in line]
    assert sorted(tuple(r)[1:] for r in index_history(spark, scratch_dir).collect()) == [(0, 2, 1), (1, 0, 2), (1, 1, 3), (3, 0, 3)]


def test_a_part_is_read_once_and_only_if_finished(spark, scratch_dir):
    assert finished_parts(spark, f"{scratch_dir}/none") == {}
    for _ in range(2):  # a batch written again after a crash
        write_part(spark.range(3), scratch_dir, "batch-1")
    os.makedirs(f"{scratch_dir}/batch-2/unfinished")
    parts = finished_parts(spark, scratch_dir)
    assert list(parts) == ["batch-1"]
    assert spark.read.parquet(*parts.values()).count() == 3


def test_verdict_merge_by_day_equals_one_merge_and_reruns_are_noops(spark, odd_dir, features_model, scratch_dir):
    deliveries = read_table(spark, odd_dir, "inbound_mails").withColumn("day", F.to_date("delivered_at"))
    days = sorted(r[0].isoformat() for r in deliveries.select("day").distinct().collect())

    def score(df):
        return score_messages(df, features_model)

    by_day = f"{scratch_dir}/by_day"
    for day in days:
        assert merge_deliveries(spark, by_day, day, deliveries.where(F.col("day") == F.lit(day).cast("date")), score)
    assert not merge_deliveries(spark, by_day, days[0], deliveries.where(F.col("day") == F.lit(days[0]).cast("date")), score)
    once = f"{scratch_dir}/once"
    merge_deliveries(spark, once, days[-1], deliveries, score)
    def table(path):
        return sorted(tuple(r) for r in read_verdicts(spark, path).select("msg_id", "verdict", "first_delivered_at", "last_delivered_at", "n_deliveries").collect())

    assert table(by_day) == table(once)


@pytest.fixture(scope="module")
def features_model(spark):
    # Made-up training mails.
    docs = spark.createDataFrame(
        [("a", 1.0, "free money now"), ("b", 0.0, "meeting at noon"), ("c", 1.0, "win cash"), ("d", 0.0, "the minutes")],
        "uri string, label double, text string",
    )
    return fit_naive_bayes(bucket_pairs(docs, keys=("label",)))


def test_stored_model_checks_on_odd_rows(spark, odd_dir):
    models = read_table(spark, odd_dir, "stored_models")
    checked = {r["model_id"]: (r["valid"], r["reason"]) for r in validity(models).collect()}
    rows = {r["model_id"]: r for r in models.collect()}
    for mid, (valid, reason) in checked.items():
        m = rows[mid]
        assert valid == (reason is None)
        if m["num_classes"] != 2:
            assert reason == "num_classes"
        if valid:
            params = m["logistic"]["weights"] if m["logistic"] is not None else m["bayes"]["theta"][0]
            assert len(params) == m["num_features"]


def test_saved_model_loads_back_equal(spark, features_model, scratch_dir):
    path = f"{scratch_dir}/model"
    save_model(spark, features_model, path)
    loaded = load_model(spark, path)
    assert loaded.labels == features_model.labels
    assert loaded.pi == pytest.approx(features_model.pi)
    assert [list(t) for t in loaded.theta] == [pytest.approx(t) for t in features_model.theta]


def test_folders_of_saved_models_give_the_verdicts_of_the_models(spark, scratch_dir):
    # Made-up mails; "" and the astral character hash in their own ways.
    texts = ["free money now", "meeting at noon", "win cash \U0001F4B0", "the minutes", "", "   "]
    docs = spark.createDataFrame([(str(i), float(i % 2 == 0), t) for i, t in enumerate(texts)], "uri string, label double, text string")
    models = {}
    for scheme, width in [("java", 200), ("murmur3", 300)]:
        rows = bucket_pairs(docs, keys=("label",), num_features=width, scheme=scheme)
        meta = {"num_features": width, "hash_scheme": scheme}
        models[f"bayes-{scheme}-{width}"] = fit_naive_bayes(rows, **meta)
        models[f"one class {scheme}+{width}"] = fit_naive_bayes(rows.where("label = 1"), **meta)
    models["logistic"] = fit_logistic_gd(bucket_pairs(docs, keys=("label",)), num_iterations=5)[0]
    for name, model in models.items():
        save_model(spark, model, f"{scratch_dir}/{name}")
    _write(f"{scratch_dir}/damaged/metadata/part-00000", b'{"class": "x.NaiveBayesModel", "numFeatures": 2, "numClasses": 2}')
    _write(f"{scratch_dir}/damaged/data/part-00000.parquet", b"PAR1 cut off")

    stored = read_model_folders(spark, scratch_dir)
    assert {r.model_id: r.reason for r in validity(stored).collect() if not r.valid} == {"damaged": "class"}
    messages = spark.createDataFrame(list(enumerate([*texts, "free minutes at noon", "cash"])), "msg_id int, text string")
    found = {(r.model_id, r.msg_id): r.verdict for r in score_with_models(messages, usable_models(stored)).collect()}
    want = {}
    for name in models:
        scored = score_messages(messages, load_model(spark, f"{scratch_dir}/{name}"))
        want |= {(name, r.msg_id): r.verdict for r in scored.collect()}
    assert found == want and set(found.values()) == {"SPAM", "HAM"}
