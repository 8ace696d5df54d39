"""Naive Bayes jobs on the mail corpus.

Documents are the current corpus files with text; labels come from the
path (``spm``), features are classifier-token counts in 200 Java-hash
buckets, and the reproducible split puts a document in train when the
md5 of ``'42:' + uri`` says so (about 70 %).
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamdex.functions.labels import md5_bucket
from spamdex.operators.bayes import accuracy, class_statistics, fit_naive_bayes, model_from_statistics, model_table
from spamdex.operators.features import NUM_FEATURES
from spamdex.plans.corpus import labelled_features
from spamdex.sources.model_store import load_model, save_model
from spamdex.sources.storage import new_output_path

log = logging.getLogger(__name__)

SMOOTHING_GRID = (0.25, 0.5, 1.0, 2.0, 4.0)


def _split(spark, root, scheme="java", keys=()):
    feats = labelled_features(spark, root, keys=keys, scheme=scheme)
    return feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test")


def nb_model(spark: SparkSession, root: str) -> DataFrame:
    """label, bucket, log_prior, log_likelihood of the model fitted on the train side."""
    train, _ = _split(spark, root)
    return model_table(spark, fit_naive_bayes(train))


def nb_model_murmur3(spark: SparkSession, root: str) -> DataFrame:
    """The same model over MurmurHash3 buckets."""
    train, _ = _split(spark, root, scheme="murmur3")
    return model_table(spark, fit_naive_bayes(train, hash_scheme="murmur3"))


# Margins above which a mail counts as spam in the sweep.
THRESHOLDS = (-50, -20, -10, -5, -2, -1, 0, 1, 2, 5, 10, 20, 50)


def nb_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Held-out tp, fp, fn, tn, precision and recall for each margin threshold.

    A model that has seen one class only predicts it at every threshold.
    """
    def counts(threshold: int) -> Column:
        spam = F.coalesce(F.col("margin") > threshold, F.col("prediction") == 1.0)
        cells = {"tp": (1.0, spam), "fp": (0.0, spam), "fn": (1.0, ~spam), "tn": (0.0, ~spam)}
        found = [F.count_if((F.col("label") == label) & said).alias(name) for name, (label, said) in cells.items()]
        return F.struct(F.lit(float(threshold)).alias("threshold"), *found)

    table = _scored_test(spark, root).agg(F.array(*map(counts, THRESHOLDS)).alias("rows")).select(F.inline("rows"))
    return table.withColumn("precision", F.try_divide("tp", F.col("tp") + F.col("fp"))).withColumn(
        "recall", F.try_divide("tp", F.col("tp") + F.col("fn"))
    )


def _scored_test(spark, root) -> DataFrame:
    train, test = _split(spark, root)
    model = fit_naive_bayes(train)
    scored = test.select("uri", "label", model.margin_from_pairs(F.col("pairs")).alias("margin"))
    return scored.withColumn("prediction", model.prediction(F.col("margin")))


def nb_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """n_correct, n_total and accuracy of the model on the test side."""
    return accuracy(_scored_test(spark, root))


def holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every test document: uri, label, margin (log-odds of spam) and prediction."""
    return _scored_test(spark, root)


def nb_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test documents per (label, prediction), all four pairs, zeros included."""
    scored = _scored_test(spark, root)
    counts = scored.agg(
        *[
            F.count_if((F.col("label") == lab) & (F.col("prediction") == pred)).alias(f"n_{int(lab)}_{int(pred)}")
            for lab in (0.0, 1.0)
            for pred in (0.0, 1.0)
        ]
    )
    cells = [
        F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(f"n_{int(lab)}_{int(pred)}").alias("n"))
        for lab in (0.0, 1.0)
        for pred in (0.0, 1.0)
    ]
    return counts.select(F.inline(F.array(*cells)))


def nb_smoothing_sweep(spark: SparkSession, root: str, grid=SMOOTHING_GRID) -> DataFrame:
    """Held-out accuracy for each smoothing strength.

    The class statistics are aggregated once; each strength only changes
    the driver-side arithmetic, and one pass scores the test side under all
    of them.
    """
    train, test = _split(spark, root)
    docs, sums = class_statistics(train)
    models = [model_from_statistics(docs, sums, smoothing=lam) for lam in grid]
    cols = []
    for i, model in enumerate(models):
        margin = model.margin_from_pairs(F.col("pairs"))
        cols.append(F.count_if(model.prediction(margin) == F.col("label")).alias(f"c{i}"))
    agg = test.agg(F.count(F.lit(1)).alias("n_total"), *cols)
    rows = F.array(*[F.struct(F.lit(float(lam)).alias("lambda"), F.col(f"c{i}").alias("n_correct")) for i, lam in enumerate(grid)])
    out = agg.select("n_total", F.inline(rows))
    return out.select(
        "lambda", "n_correct", "n_total",
        F.when(F.col("n_total") > 0, F.col("n_correct") / F.col("n_total")).alias("accuracy"),
    )


def cross_validated_nb_accuracy(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Accuracy of each fold when the model is fitted on the other folds.

    One aggregation collects class statistics per fold; the model of fold k
    is the total minus fold k, built on the driver from at most
    folds x classes x buckets sums. One pass then scores every document
    with its own fold's model (a literal per fold).
    """
    feats = labelled_features(spark, root).withColumn("fold", md5_bucket(F.col("uri"), folds).cast("int"))
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = _fold_statistics(feats, folds)
        total_docs: dict = {}
        total_sums: dict = {}
        for docs, sums in stats:
            for c, n in docs.items():
                total_docs[c] = total_docs.get(c, 0) + n
            for c, row in sums.items():
                acc = total_sums.setdefault(c, {})
                for j, t in row.items():
                    acc[j] = acc.get(j, 0.0) + t
        prediction = F.lit(None).cast("double")
        for k in reversed(range(folds)):
            docs_k, sums_k = stats[k]
            rest_docs = {c: total_docs[c] - docs_k.get(c, 0) for c in total_docs}
            rest_sums = {c: {j: t - sums_k.get(c, {}).get(j, 0.0) for j, t in row.items()} for c, row in total_sums.items()}
            model = model_from_statistics(rest_docs, rest_sums)
            prediction = F.when(F.col("fold") == k, model.prediction(model.margin_from_pairs(F.col("pairs")))).otherwise(prediction)
        scored = feats.select("fold", "label", prediction.alias("prediction"))
        agg = scored.groupBy("fold").agg(
            F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"), F.count(F.lit(1)).alias("n_total")
        )
        all_folds = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
        out = all_folds.join(agg, "fold", "left").select(
            "fold",
            F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
            F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total"),
        )
        result = out.withColumn("accuracy", F.when(F.col("n_total") > 0, F.col("n_correct") / F.col("n_total")).cast("double"))
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        feats.unpersist()


def _fold_statistics(feats: DataFrame, folds: int) -> list[tuple[dict, dict]]:
    rows = feats.select("fold", "label", F.posexplode_outer("pairs").alias("pos", "p"))
    agg = rows.groupBy("fold", "label", F.col("p.bucket").alias("bucket")).agg(
        F.sum(F.coalesce(F.col("p.tf"), F.lit(0.0))).alias("t"),
        F.sum(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1).otherwise(0)).alias("docs"),
    )
    stats: list[tuple[dict, dict]] = [({}, {}) for _ in range(folds)]
    for fold, label, bucket, t, n in agg.collect():
        docs, sums = stats[int(fold)]
        docs[label] = docs.get(label, 0) + int(n)
        if bucket is not None:
            sums.setdefault(label, {})[int(bucket)] = float(t)
    return stats


def nb_top_spam_buckets(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k buckets with the largest log-odds of spam (ties: lower bucket first)."""
    train, _ = _split(spark, root)
    model = fit_naive_bayes(train)
    if not model.is_binary:
        return spark.createDataFrame([], "rank int, bucket int, log_odds double")
    weights, _ = model.log_odds()
    ranked = sorted(range(len(weights)), key=lambda j: (-weights[j], j))[:k]
    return spark.createDataFrame(
        [(i + 1, j, float(weights[j])) for i, j in enumerate(ranked)], "rank int, bucket int, log_odds double"
    )


def nb_per_corpus_models(spark: SparkSession, root: str, smoothing: float = 1.0, num_features: int = NUM_FEATURES) -> DataFrame:
    """One naive Bayes model per corpus, as rows of (corpus, label, bucket).

    Computed entirely in Spark, so the number of corpora is not limited by
    the driver: class sums per (corpus, label, bucket), a full bucket grid
    per (corpus, label) generated by ``sequence``, and per-corpus totals by
    window over the small per-class table.
    """
    train, _ = _split(spark, root, keys=("corpus",))
    rows = train.select("corpus", "label", F.posexplode_outer("pairs").alias("pos", "p"))
    sums = rows.groupBy("corpus", "label", F.col("p.bucket").alias("bucket")).agg(
        F.sum(F.coalesce(F.col("p.tf"), F.lit(0.0))).alias("t"),
        F.sum(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1).otherwise(0)).alias("docs"),
    )
    per_class = sums.groupBy("corpus", "label").agg(F.sum("docs").alias("n_c"), F.sum("t").alias("t_c"))
    by_corpus = Window.partitionBy("corpus")
    lam = float(smoothing)
    classes = per_class.select(
        "corpus", "label", "t_c",
        (F.log(F.col("n_c") + lam) - F.log(F.sum("n_c").over(by_corpus) + F.count(F.lit(1)).over(by_corpus) * lam)).alias("log_prior"),
    )
    grid = classes.select("corpus", "label", "log_prior", "t_c", F.explode(F.sequence(F.lit(0), F.lit(num_features - 1))).alias("bucket"))
    bucket_sums = sums.where(F.col("bucket").isNotNull()).select("corpus", "label", "bucket", "t")
    full = grid.join(bucket_sums, ["corpus", "label", "bucket"], "left")
    return full.select(
        "corpus", "label", F.col("bucket").cast("int").alias("bucket"), "log_prior",
        (F.log(F.coalesce("t", F.lit(0.0)) + lam) - F.log(F.col("t_c") + num_features * lam)).alias("log_likelihood"),
    )


def train_spam_detector_bayes(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The whole naive Bayes training job.

    Labels and featurizes the corpus once (persisted), fits on the train
    side, reports held-out accuracy, saves the model to a new folder and
    returns the saved model read back with the accuracy: labels, pi, theta,
    num_features, num_classes, accuracy.
    """
    feats = labelled_features(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_naive_bayes(feats.where(F.col("split") == "train"))
        test = feats.where(F.col("split") == "test")
        margin = model.margin_from_pairs(F.col("pairs"))
        acc = accuracy(test.select("label", model.prediction(margin).alias("prediction"))).collect()[0]["accuracy"]
        log.info("naive Bayes held-out accuracy: %s", acc)
        path = out_path or new_output_path(spark, "naive_bayes_model")
        save_model(spark, model, path)
    finally:
        feats.unpersist()
    loaded = load_model(spark, path)
    return spark.createDataFrame(
        [(loaded.labels, loaded.pi, loaded.theta, loaded.num_features, loaded.num_classes, acc)],
        "labels array<double>, pi array<double>, theta array<array<double>>, num_features bigint, num_classes bigint, accuracy double",
    )


def train_bayes_random_holdout(spark: SparkSession, root: str, weights=(0.7, 0.3)) -> DataFrame:
    """Naive Bayes with an unseeded random 70/30 split, as the original job did.

    Returns one row: the fitted model (labels, pi, theta), the side sizes
    and the held-out accuracy, which varies from run to run.
    """
    feats = labelled_features(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = feats.randomSplit(list(weights))
        model = fit_naive_bayes(train)
        margin = model.margin_from_pairs(F.col("pairs"))
        row = accuracy(test.select("label", model.prediction(margin).alias("prediction"))).collect()[0]
        n_train = train.count()
    finally:
        feats.unpersist()
    log.info("naive Bayes accuracy: %s", row["accuracy"])
    return spark.createDataFrame(
        [(model.labels, model.pi, model.theta, n_train, row["n_total"], row["n_correct"], row["accuracy"])],
        "labels array<double>, pi array<double>, theta array<array<double>>, n_train bigint, n_test bigint, n_correct bigint, accuracy double",
    )
