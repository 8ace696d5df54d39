"""Saving and loading classifiers.

A saved model is a folder with two small tables, laid out like MLlib's:

* ``metadata/``: one JSON line with ``class``, ``version``,
  ``numFeatures``, ``numClasses`` and, because scoring with another hash
  or tokenizer raises no error but gives wrong answers, ``hashScheme`` and
  ``tokenizer``;
* ``data/``: one Parquet row of parameters: ``labels, pi, theta,
  modelType`` for naive Bayes, ``weights, intercept, threshold`` for
  logistic regression.

Both tables hold a single row whose size is bounded by the feature width,
so reading them back to the driver is safe.

:func:`read_model_folders` reads any number of folders at once, also those that
MLlib wrote, where the weights are a vector and no hash scheme is named.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.operators.bayes import NaiveBayesModel
from spamdex.operators.logistic import LogisticModel

# Class names and format versions written into the metadata.
NAIVE_BAYES_CLASS = "org.apache.spark.mllib.classification.NaiveBayesModel"
LOGISTIC_CLASS = "org.apache.spark.mllib.classification.LogisticRegressionModel"
NAIVE_BAYES_VERSION = "2.0"
LOGISTIC_VERSION = "1.0"


def save_model(spark: SparkSession, model, path: str) -> None:
    """Write ``model`` to a new folder ``path``; fails if it exists."""
    if isinstance(model, NaiveBayesModel):
        meta = {"class": NAIVE_BAYES_CLASS, "version": NAIVE_BAYES_VERSION, "numClasses": model.num_classes}
        data = spark.createDataFrame(
            [([float(x) for x in model.labels], [float(x) for x in model.pi], [[float(v) for v in r] for r in model.theta], "multinomial")],
            "labels array<double>, pi array<double>, theta array<array<double>>, modelType string",
        )
    elif isinstance(model, LogisticModel):
        meta = {"class": LOGISTIC_CLASS, "version": LOGISTIC_VERSION, "numClasses": 2}
        data = spark.createDataFrame(
            [([float(x) for x in model.weights], float(model.intercept), model.threshold)],
            "weights array<double>, intercept double, threshold double",
        )
    else:
        raise TypeError(f"cannot save {type(model).__name__}")
    meta.update(numFeatures=model.num_features, hashScheme=model.hash_scheme, tokenizer=model.tokenizer)
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("errorifexists").text(f"{path}/metadata")
    data.coalesce(1).write.mode("errorifexists").parquet(f"{path}/data")


def load_metadata(spark: SparkSession, path: str) -> dict:
    lines = spark.read.text(f"{path}/metadata").collect()
    return json.loads(lines[0]["value"])


def load_model(spark: SparkSession, path: str):
    """Read a model written by :func:`save_model`."""
    meta = load_metadata(spark, path)
    row = spark.read.parquet(f"{path}/data").collect()[0]
    common = {
        "num_features": int(meta["numFeatures"]),
        "hash_scheme": meta.get("hashScheme", "java"),
        "tokenizer": meta.get("tokenizer", "classifier"),
    }
    if meta["class"] == NAIVE_BAYES_CLASS:
        return NaiveBayesModel(labels=list(row["labels"]), pi=list(row["pi"]), theta=[list(r) for r in row["theta"]], **common)
    if meta["class"] == LOGISTIC_CLASS:
        return LogisticModel(weights=list(row["weights"]), intercept=row["intercept"], threshold=row["threshold"], **common)
    raise ValueError(f"unknown model class {meta['class']!r}")


PARAMETERS = (
    "model_id string, logistic struct<weights: array<double>, intercept: double, threshold: double>, "
    "bayes struct<labels: array<double>, pi: array<double>, theta: array<array<double>>, model_type: string>"
)


def _weights(stored: list | dict | None) -> list | None:
    """Logistic weights from an array or from a dense (type 1) or sparse vector."""
    if not isinstance(stored, dict) or stored["type"] == 1:
        return stored["values"] if isinstance(stored, dict) else stored
    filled = [0.0] * stored["size"]
    for i, value in zip(stored["indices"], stored["values"], strict=True):
        filled[i] = value
    return filled


def _parameters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parameters in each data file, by the columns that the file itself has."""
    for batch in batches:
        out = []
        for name, content in zip(batch["model_id"].to_pylist(), batch["content"], strict=True):
            try:
                rows = pq.read_table(pa.BufferReader(content.as_buffer())).to_pylist()
            except pa.ArrowInvalid:  # a damaged file leaves its model without parameters
                continue
            for row in rows:
                kinds = {"model_id": name, "logistic": None, "bayes": None}
                if row.get("weights") is not None:
                    kinds["logistic"] = {"weights": _weights(row["weights"]), "intercept": row.get("intercept"), "threshold": row.get("threshold")}
                if row.get("labels") is not None:
                    kinds["bayes"] = {k: row.get(k) for k in ("labels", "pi", "theta")} | {"model_type": row.get("modelType")}
                out.append(kinds)
        numbers = pa.list_(pa.float64())
        logistic = pa.struct({"weights": numbers, "intercept": pa.float64(), "threshold": pa.float64()})
        bayes = pa.struct({"labels": numbers, "pi": numbers, "theta": pa.list_(numbers), "model_type": pa.string()})
        yield pa.RecordBatch.from_pylist(out, pa.schema({"model_id": pa.string(), "logistic": logistic, "bayes": bayes}))


def read_model_folders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per model folder under ``folder``, in the columns of the stored models table.

    Reads the folders of :func:`save_model` and of MLlib side by side.
    ``model_id`` is the folder's name, ``hash_scheme`` is null where the metadata
    don't name one, and parameters that are missing or can't be read are null.
    Nothing is checked here.
    """
    def named(part: str) -> DataFrame:
        files = spark.read.format("binaryFile").load(f"{folder}/*/{part}/part-*")
        return files.select(F.regexp_extract("path", f"([^/]+)/{part}/[^/]+$", 1).alias("model_id"), "content")

    fields = "class string, numFeatures bigint, numClasses bigint, hashScheme string"
    metadata = named("metadata").select("model_id", F.from_json(F.col("content").cast("string"), fields).alias("m"))
    # Data files without rows may stand beside the one that has the parameters.
    parameters = named("data").mapInArrow(_parameters, PARAMETERS)
    return metadata.join(parameters, "model_id", "left").select(
        "model_id", F.col("m.class").alias("model_class"), F.col("m.numFeatures").alias("num_features"),
        F.col("m.numClasses").alias("num_classes"), F.col("m.hashScheme").alias("hash_scheme"), "logistic", "bayes",
    )
