"""Quality score of a document from its bytes, by a small convolutional network.

The network slides learned filters over overlapping chunks that cover the whole
text, keeps each filter's strongest response in every chunk, averages the chunks
and turns the result into one probability. It is trained and applied in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.llm.common import utf8
from spamdex.sources.tables import DOCUMENTS, LABELS, read_table

CHUNK = 512  # bytes
WIDTH = 6  # bytes under a filter; neighbouring chunks share all but one of them
FILTERS = 12
HIDDEN = 8
BATCH = 64  # chunks computed at once
KEEP_SCORE = 0.3


def chunks_of(text: bytes | None) -> np.ndarray:
    """The text's chunks as rows of bytes; the last one is padded with zeros."""
    data, step = np.frombuffer(text or b"", np.uint8), CHUNK - WIDTH + 1
    count = max(1, -(-(len(data) - WIDTH + 1) // step))
    padded = np.zeros((count - 1) * step + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteNetwork:
    """``table[k, byte]`` holds each filter's weight for a byte at its k-th place."""

    table: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response per chunk and where it is."""
        span, tops, places = CHUNK - WIDTH + 1, [], []
        for at in range(0, len(chunks), BATCH):
            part = chunks[at : at + BATCH]
            response = self.table[0].take(part[:, :span], axis=0)
            for k in range(1, WIDTH):
                response += self.table[k].take(part[:, k : k + span], axis=0)
            places.append(response.argmax(axis=1))
            tops.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0] + self.bias)
        return np.concatenate(tops), np.concatenate(places)

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Mean over the chunks of the filters' strongest positive responses."""
        span, total = CHUNK - WIDTH + 1, np.zeros(self.bias.shape)
        for at in range(0, len(chunks), BATCH):
            part = chunks[at : at + BATCH]
            response = self.table[0].take(part[:, :span], axis=0)
            for k in range(1, WIDTH):
                response += self.table[k].take(part[:, k : k + span], axis=0)
            total += np.maximum(response.max(axis=1) + self.bias, 0).sum(axis=0)
        return total / len(chunks)

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        inner = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return 1 / (1 + np.exp(-np.clip(inner @ self.out + self.out_bias[0], -30, 30)))

    def score(self) -> Column:
        """Probability that column ``text`` is of good quality."""
        network = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            pooled = np.array([network.pooled(chunks_of(t)) for t in texts]).reshape(len(texts), len(network.bias))
            return pd.Series(network.probability(pooled))

        return scored(utf8("text"))


def train_network(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit the network by Adam on documents given as chunks, with both labels weighted alike."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, (FILTERS, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1),
    )
    names = ("table", "bias", "hidden", "hidden_bias", "out", "out_bias")
    first, second, step = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    weight = np.where(labels == 1, 0.5 / max((labels == 1).mean(), 1e-9), 0.5 / max((labels == 0).mean(), 1e-9))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            chunks = np.concatenate([texts[i] for i in batch])
            sizes = np.array([len(texts[i]) for i in batch])
            owner = np.repeat(np.arange(len(batch)), sizes)
            top, place = net.strongest(chunks)
            pooled = np.zeros((len(batch), FILTERS))
            np.add.at(pooled, owner, np.maximum(top, 0))
            pooled /= sizes[:, None]
            inner = np.tanh(pooled @ net.hidden + net.hidden_bias)
            error = (net.probability(pooled) - labels[batch]) * weight[batch] / len(batch)
            back = np.outer(error, net.out) * (1 - inner**2)
            to_top = ((back @ net.hidden.T) / sizes[:, None])[owner] * (top > 0)
            table = np.zeros_like(net.table)
            for k in range(WIDTH):
                byte = np.take_along_axis(chunks, place + k, 1)
                np.add.at(table[k], (byte, np.arange(FILTERS)), to_top)
            grads = (table, to_top.sum(0), pooled.T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True))
            step += 1
            for n, g in zip(names, grads, strict=True):
                first[n] = 0.9 * first[n] + 0.1 * g
                second[n] = 0.99 * second[n] + 0.01 * g * g
                move = rate * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-8)
                setattr(net, n, (getattr(net, n) - move).astype(getattr(net, n).dtype))
    return net


def held_out(doc_id: Column | str) -> Column:
    """The fifth of the documents that is never learnt from, chosen by a checksum of the id."""
    return F.coalesce(F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality_network(docs: DataFrame, labels: DataFrame, per_label: int = 1200) -> ByteNetwork | None:
    """Train on at most ``per_label`` documents of each label, none of them held out.

    Labels of documents that ``docs`` lacks don't count towards ``per_label``.
    Training covers the whole texts, as scoring does. Returns None if the labels
    don't hold both kinds.
    """
    marks = labels.where("quality in (0, 1)").where(~held_out("doc_id")).join(docs.select("doc_id"), "doc_id", "left_semi")
    picks = [marks.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for q in (0, 1)]
    chosen = F.broadcast(picks[0].union(picks[1]).select(F.col("doc_id").alias("labelled_id"), "quality"))
    joined = docs.join(chosen, F.col("doc_id") == F.col("labelled_id"))
    rows = joined.select("doc_id", "quality", utf8("text").alias("text")).toPandas().sort_values(["doc_id", "text"])
    if rows.quality.nunique() < 2:
        return None
    return train_network([chunks_of(t) for t in rows.text], rows.quality.to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from ``KEEP_SCORE`` on).

    Null texts are scored as empty ones. Without labels of both kinds every
    score is 0.5. Other columns of ``docs`` are not read.
    """
    network = fit_quality_network(docs, labels, **options)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), (network.score() if network else F.lit(0.5)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_likely_good(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None, **options) -> DataFrame:
    """The documents that score ``KEEP_SCORE`` or more, with all their columns.

    The network learns from ``labelled``, or from ``docs`` if that is not given.
    Documents that were filtered before hold few bad examples to learn from, so
    pass the unfiltered ones then.
    """
    network = fit_quality_network(docs if labelled is None else labelled, labels, **options)
    return docs.where(network.score() >= KEEP_SCORE) if network else docs


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learnt from ``labels``."""
    return score_quality(read_table(spark, root, DOCUMENTS), read_table(spark, root, LABELS))
