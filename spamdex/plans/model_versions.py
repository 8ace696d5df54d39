"""Choosing and refreshing the spam model: the better of two algorithms, one version a month."""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamdex.functions.labels import path_label
from spamdex.operators.bayes import NaiveBayesModel, fit_naive_bayes, model_from_statistics
from spamdex.operators.features import bucket_pairs
from spamdex.operators.logistic import fit_logistic_gd
from spamdex.plans.corpus import labelled_features, mail_files
from spamdex.sources.model_store import save_model
from spamdex.sources.storage import new_output_path

CELLS = {"tp": (1.0, 1.0), "fp": (0.0, 1.0), "fn": (1.0, 0.0), "tn": (0.0, 0.0)}  # label, prediction


def confusion() -> list[Column]:
    """Counts of ``label`` and ``prediction``, spam being positive."""
    return [F.count_if((F.col("label") == label) & (F.col("prediction") == said)).alias(name) for name, (label, said) in CELLS.items()]


def train_and_save_best_model(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Fit naive Bayes and logistic regression on the train side and save the more accurate one.

    One row per algorithm: tp, fp, fn, tn and accuracy on the test side, and
    whether it was saved. Naive Bayes wins ties.
    """
    feats = labelled_features(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test")
        models = {"naive_bayes": fit_naive_bayes(train), "logistic": fit_logistic_gd(train)[0]}
        rows = {}
        for name, model in models.items():
            margin = model.margin_from_pairs(F.col("pairs"))
            # Naive Bayes that saw one class has no margin and predicts that class.
            said = model.prediction(margin) if name == "naive_bayes" else F.when(margin > 0, 1.0).otherwise(0.0)
            counts = test.select("label", said.alias("prediction")).agg(*confusion()).first()
            right, total = counts["tp"] + counts["tn"], sum(counts)
            rows[name] = (*counts, right / total if total else None)
    finally:
        feats.unpersist()
    best = "logistic" if (rows["logistic"][-1] or 0) > (rows["naive_bayes"][-1] or 0) else "naive_bayes"
    save_model(spark, models[best], out_path or new_output_path(spark, "best_model"))
    return spark.createDataFrame(
        [(name, *row, name == best) for name, row in rows.items()],
        "algorithm string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, saved boolean",
    )


def scan_month() -> Column:
    """Month of ``scanned_at`` in UTC, counted from year 0, in any session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("scanned_at") / 86_400_000_000).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def monthly_versions(rows: DataFrame) -> DataFrame:
    """Versions of each file that were current at the end of some month.

    Columns: uri, text, month (from which on the version holds), until (the month
    that replaces it, null for the last) and is_new (the file's first month).
    """
    latest = rows.groupBy("uri", scan_month().alias("month")).agg(
        F.max(F.struct("modified_at", "scanned_at", "text")).alias("version")
    )
    in_order = Window.partitionBy("uri").orderBy("month")
    earlier = F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changed = latest.withColumn("earlier", earlier).where(F.col("earlier").isNull() | (F.col("version") > F.col("earlier")))
    return changed.select("uri", "version.text", "month", F.lead("month").over(in_order).alias("until"), F.col("earlier").isNull().alias("is_new"))


def class_count_changes(feats: DataFrame) -> DataFrame:
    """month, label, bucket, docs, t: what each month's new and changed files add to the class counts."""
    steps = F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    signed = feats.select("label", "pairs", F.inline(steps)).where("month IS NOT NULL")
    rows = signed.select("month", "sign", "label", F.posexplode_outer("pairs").alias("pos", "p"))
    return rows.groupBy("month", "label", F.col("p.bucket").alias("bucket")).agg(
        F.sum(F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("sign")).otherwise(0)).alias("docs"),
        F.sum(F.coalesce("p.tf", F.lit(0.0)) * F.col("sign")).alias("t"),
    )


def models_by_month(changes: DataFrame, months: list[int]) -> dict[int, NaiveBayesModel]:
    """The model at the end of each month that has documents: all changes so far, summed.

    Only the changed sums of each month reach Spark's driver, at most two for
    every bucket.
    """
    by_month: dict[int, list] = {}
    for row in changes.collect():
        by_month.setdefault(row["month"], []).append(row)
    docs: dict[float, int] = {}
    sums: dict[float, dict[int, float]] = {}
    models = {}
    for month in months:
        for _, label, bucket, n, t in by_month.get(month, []):
            docs[label] = docs.get(label, 0) + n
            if bucket is not None:
                of_label = sums.setdefault(label, {})
                of_label[bucket] = of_label.get(bucket, 0.0) + t
        if sum(docs.values()):
            models[month] = model_from_statistics(docs, sums)
    return models


def _scoring_rows(spark: SparkSession, models: dict[int, NaiveBayesModel]) -> DataFrame:
    """Each month's model as one row, under the month whose new mails it is tested on."""
    rows = []
    for month, model in models.items():
        weights, intercept = model.log_odds() if model.is_binary else (None, None)
        rows.append((month + 1, weights, intercept, None if model.is_binary else model.labels[0]))
    return spark.createDataFrame(rows, "month int, weights array<double>, intercept double, only double")


def monthly_model_refresh(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Refresh the model every month and test each version on the next month's new mails.

    The class counts that each month's new and changed files add are stored in
    ``class_counts``, and each month's model in a folder of its own. One row per
    month: month, n_docs fitted, tp, fp, fn, tn and accuracy.
    """
    path = out_path or new_output_path(spark, "monthly_models")
    versions = monthly_versions(mail_files(spark, root))
    months = sorted(r[0] for r in mail_files(spark, root).select(scan_month()).distinct().collect())
    documents = versions.where(F.col("text").isNotNull()).withColumn("label", path_label(F.col("uri")))
    feats = bucket_pairs(documents, keys=("label", "month", "until", "is_new")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        class_count_changes(feats).write.mode("errorifexists").parquet(f"{path}/class_counts")
        models = models_by_month(spark.read.parquet(f"{path}/class_counts"), months)
        for month, model in models.items():
            save_model(spark, model, f"{path}/{month // 12:04d}-{month % 12 + 1:02d}")
        tests = feats.where("is_new").join(F.broadcast(_scoring_rows(spark, models)), "month")
        margin = F.aggregate("pairs", F.col("intercept"), lambda acc, p: acc + F.element_at("weights", p["bucket"] + 1) * p["tf"])
        said = F.coalesce("only", F.when(margin > 0, 1.0).otherwise(0.0))
        tested = {r["month"] - 1: r for r in tests.select("month", "label", said.alias("prediction")).groupBy("month").agg(*confusion()).collect()}
    finally:
        feats.unpersist()
    rows = []
    for month, model in models.items():
        tp, fp, fn, tn = tested[month][1:] if month in tested else (0, 0, 0, 0)
        total = tp + fp + fn + tn
        rows.append((date(month // 12, month % 12 + 1, 1), sum(model.class_counts), tp, fp, fn, tn, (tp + tn) / total if total else None))
    return spark.createDataFrame(rows, "month date, n_docs bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double")
