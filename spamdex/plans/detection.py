"""Detection jobs: train on the corpus, then mark inbound mail SPAM or HAM.

Inbound messages count once each, from their earliest delivery; a
message with null text gets a null verdict.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.operators.features import NUM_FEATURES, bucket_pairs, with_vectors
from spamdex.plans.corpus import feature_table, inbound_messages, labelled_features, score_messages, train_detector, verdict
from spamdex.plans.logistic_jobs import train_logistic
from spamdex.sources.files import read_whole_files
from spamdex.sources.model_store import load_model, save_model
from spamdex.sources.storage import new_output_path


def detect_spam(spark: SparkSession, root: str) -> DataFrame:
    """msg_id, prediction, verdict of the naive Bayes detector for every inbound message."""
    model = train_detector(spark, root)
    return score_messages(inbound_messages(spark, root), model).select("msg_id", "prediction", "verdict")


def classify_folder(spark: SparkSession, root: str, folder: str, depth: int = 3) -> DataFrame:
    """name, verdict of every ``.txt`` file ``depth`` levels under ``folder``, empty files included.

    The model is the one of :func:`detect_spam`, trained on the corpus in
    ``root``; a missing corpus raises ``FileNotFoundError``, and one without documents ``ValueError``.
    """
    try:
        model = train_detector(spark, root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no training corpus in {root}") from error
    if not model.labels:
        raise ValueError(f"the training corpus in {root} has no documents")
    mails = read_whole_files(spark, folder, depth, "*.txt", include_empty=True)
    return score_messages(mails, model).select("name", "verdict")


def sender_spam_share(spark: SparkSession, root: str) -> DataFrame:
    """Per sender (null is one group): messages with text, spam verdicts, spam share."""
    model = train_detector(spark, root)
    messages = inbound_messages(spark, root, ("text", "sender")).where(F.col("text").isNotNull())
    scored = score_messages(messages, model)
    agg = scored.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("verdict") == "SPAM").alias("n_spam")
    )
    return agg.withColumn("spam_share", F.col("n_spam") / F.col("n_messages"))


def nb_vs_lr_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Messages with text per (naive Bayes verdict, logistic verdict) pair."""
    features = feature_table(spark, root)
    nb = train_detector(spark, root, features=features)
    lr, _ = train_logistic(spark, root, features=features)
    messages = inbound_messages(spark, root).where(F.col("text").isNotNull())
    nb_scored = score_messages(messages, nb).select("msg_id", "text", F.col("verdict").alias("nb_verdict"))
    both = score_messages(nb_scored, lr).select("nb_verdict", F.col("verdict").alias("lr_verdict"))
    return both.groupBy("nb_verdict", "lr_verdict").agg(F.count(F.lit(1)).alias("n"))


def model_round_trip(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Save both trained models, load them back and score inbound mail with the copies.

    Rows: algorithm ('naive_bayes' or 'logistic'), msg_id, verdict.
    """
    base = out_path or new_output_path(spark, "models")
    features = feature_table(spark, root)
    save_model(spark, train_detector(spark, root, features=features), f"{base}/naive_bayes")
    save_model(spark, train_logistic(spark, root, features=features)[0], f"{base}/logistic")
    messages = inbound_messages(spark, root)
    outs = []
    for algorithm in ("naive_bayes", "logistic"):
        loaded = load_model(spark, f"{base}/{algorithm}")
        scored = score_messages(messages, loaded)
        outs.append(scored.select(F.lit(algorithm).alias("algorithm"), "msg_id", "verdict"))
    return outs[0].unionByName(outs[1])


def train_classifier_by_code(spark: SparkSession, root: str, codes=(1, 2, 7)) -> DataFrame:
    """Train the classifier picked by integer code: 1 is naive Bayes, any other logistic.

    Rows per (code, bucket): algorithm, weight (log-odds of the bucket, or
    the logistic weight) and intercept.
    """
    rows = []
    fitted: dict[str, tuple] = {}
    for code in codes:
        family = "naive_bayes" if code == 1 else "logistic"
        if family not in fitted:
            fitted[family] = train_by_code(spark, root, code)[1]
        weights, intercept = fitted[family]
        rows += [(int(code), family, j, float(w), float(intercept)) for j, w in enumerate(weights)]
    return spark.createDataFrame(rows, "code int, algorithm string, bucket int, weight double, intercept double")


def train_by_code(spark: SparkSession, root: str, code: int):
    """Code 1 fits naive Bayes on the train side; every other code fits logistic regression."""
    if code == 1:
        return "naive_bayes", train_detector(spark, root).log_odds()
    model, _ = train_logistic(spark, root)
    return "logistic", (model.weights, model.intercept)


def custom_estimator(spark: SparkSession, root: str, estimator: Estimator | None = None, num_features: int = NUM_FEATURES) -> DataFrame:
    """Fit a caller-supplied Spark ML estimator on the labelled features; score inbound mail.

    The estimator sees ``label`` and ``features``, a sparse vector of bucket
    counts (train side of the split); inbound messages are featurized the
    same way. Default: Spark ML's multinomial naive Bayes with smoothing 0.5.
    Rows: msg_id, prediction, verdict.
    """
    est = estimator or NaiveBayes(smoothing=0.5, modelType="multinomial")
    train = labelled_features(spark, root, num_features=num_features).where(F.col("split") == "train")
    fitted = est.fit(with_vectors(train.select("label", "pairs"), num_features))
    messages = inbound_messages(spark, root).withColumn("has_text", F.col("text").isNotNull())
    pairs = bucket_pairs(messages, "msg_id", "text", keys=("has_text",), num_features=num_features)
    scored = fitted.transform(with_vectors(pairs.select("msg_id", "has_text", "pairs"), num_features))
    prediction = F.when(F.col("has_text"), F.col("prediction").cast("double"))
    return scored.select("msg_id", prediction.alias("prediction")).withColumn("verdict", verdict(F.col("prediction")))
