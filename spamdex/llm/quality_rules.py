"""Quality rules: counts over whole texts, judged by fixed rules and an isolation forest.

The forest learns how the counts of good documents usually look. Documents
that its random splits isolate early are anomalies; the score above which a
document is rejected is calibrated on all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.llm.common import saved, utf8
from spamdex.llm.isolation_forest import Forest, fit_forest
from spamdex.sources.tables import DOCUMENTS, LABELS, read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
WINDOW = 8  # words of a repeated passage
MIN_WORDS = 20
MAX_REPEATED = 0.3  # share of words in repeated passages

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_marks")
COUNTS_TYPE = "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">"


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in a run of ``width`` words that occurs twice or more."""
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    size = 1
    while size < width and len(known) < len(words):
        # Runs get a number by joining the numbers of two shorter runs inside them.
        step = min(size, width - size)
        if len(codes) <= step + 1:
            return 0
        pairs = codes[:-step] * (int(codes.max()) + 1) + codes[step:]
        kinds, codes = np.unique(pairs, return_inverse=True)
        size += step
        if len(kinds) == len(codes):
            return 0
    if size < width:
        return 0
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + width, -1)
    return int((np.cumsum(edge) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; null counts as empty."""
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip(SPACES)]
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = len(text) - int(of[0x80:0xC0].sum())  # bytes that continue a character don't count
    blanks = int(of[list(SPACES)].sum())
    return (
        len(words),
        chars - blanks,
        int(of[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        int(of[65:91].sum()),
        int(of[48:58].sum()),
        int(of[list(b"!?.,;:")].sum()),
    )


def count_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")


def base_failed(counts):
    """Whether the fixed rules reject; ``counts`` may be a pandas or a Spark frame."""
    return (counts.n_words < MIN_WORDS) | (counts.n_repeat_words > MAX_REPEATED * counts.n_words)


def shares(counts: pd.DataFrame) -> np.ndarray:
    """Statistics that don't depend on a text's length, one row per document.

    Repeated words aren't among them: a quoted passage is no fault, and the
    fixed rule covers texts that mostly repeat themselves.
    """
    chars, words = (counts[c].clip(lower=1) for c in ("word_chars", "n_words"))
    per_char = [np.sqrt(counts[c] / chars) for c in ("n_symbols", "n_capitals", "n_digits", "n_marks")]
    return np.column_stack([*per_char, np.log(chars / words)])


@dataclass(frozen=True)
class RulesModel:
    """A fitted forest with the highest anomaly score that still passes."""

    forest: Forest | None
    threshold: float

    def scores(self, counts: pd.DataFrame) -> np.ndarray:
        return self.forest.scores(shares(counts)) if self.forest and len(counts) else np.zeros(len(counts))

    def verdicts(self, counts: Column) -> Column:
        """Struct of base_failed, kept and anomaly for the struct :func:`rule_counts` makes."""
        model = self

        @F.pandas_udf("struct<base_failed: boolean, kept: boolean, anomaly: double>")
        def judged(counts: pd.DataFrame) -> pd.DataFrame:
            failed, anomaly = base_failed(counts), model.scores(counts)
            return pd.DataFrame({"base_failed": failed, "kept": ~failed & (anomaly <= model.threshold), "anomaly": anomaly})

        return judged(counts)


def rule_counts(text: Column | str) -> Column:
    """Struct of the counts of a text."""

    @F.pandas_udf(COUNTS_TYPE)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return count_texts(texts)

    return counts(utf8(text))


def fit_quality_rules(
    counted: DataFrame, labels: DataFrame, sample_rows: int = 4096, good_weight: float = 10.0, bins: int = 2000
) -> RulesModel:
    """Fit the forest and calibrate its threshold on ``counted``, doc_id and counts of each document.

    The forest is fitted on the rule statistics of the good ones among at most
    ``sample_rows`` labelled documents. The threshold uses every labelled document: it
    rejects as large a share of the bad ones as it can, where a share of the good
    ones lost counts ``good_weight`` times as much. Without labelled good
    documents, only the fixed rules reject.
    """
    marks = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), "quality")
    known = counted.join(marks, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "quality", "counts.*").cache()
    # The filter after the limit makes executors pick the sample, not the driver.
    picked = known.orderBy(F.xxhash64("doc_id"), *COUNTS).limit(sample_rows)
    sample = picked.where(~base_failed(picked)).toPandas()
    values, good = shares(sample), (sample.quality == 1).to_numpy()
    if not good.any():
        known.unpersist()
        return RulesModel(None, 1.0)
    model = RulesModel(fit_forest(values[good], values.min(axis=0), values.max(axis=0)), 1.0)

    @F.pandas_udf("int")
    def score_bin(*columns: pd.Series) -> pd.Series:
        counts = pd.concat(columns, axis=1, keys=COUNTS)
        return pd.Series(np.where(base_failed(counts), -1, np.ceil(model.scores(counts) * bins))).astype("int32")

    held = known.groupBy(score_bin(*COUNTS).alias("bin"), "quality").count().where("bin >= 0").toPandas()
    known.unpersist()
    table = held.pivot_table(index="bin", columns="quality", values="count", aggfunc="sum", fill_value=0)
    above = table.reindex(range(bins + 1), fill_value=0).reindex(columns=[0, 1], fill_value=0)[::-1].cumsum()[::-1].shift(-1, fill_value=0)
    good_above, bad_above = above[1] / max(table[1].sum(), 1), above[0] / max(above[0].max(), 1)
    gain = bad_above - good_weight * good_above
    best = gain[gain >= gain.max() - 1e-12].index
    return RulesModel(model.forest, float(best[len(best) // 2]) / bins)  # the middle of equally good thresholds


def judge_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, counts, base_failed, kept, and then further counts and the anomaly.

    Every text is counted once. Null, empty and blank texts have no words and fail
    the fixed rules. Repeated rows are judged alike. Other columns of ``docs`` are not read.
    """
    counted = saved(docs.select("doc_id", rule_counts("text").alias("counts")), "rule-counts")
    model = fit_quality_rules(counted, labels, **options)
    named, further = ([f"counts.{c}" for c in part] for part in (COUNTS[:5], COUNTS[5:]))
    judged = counted.withColumn("verdict", model.verdicts(F.col("counts")))
    return judged.select("doc_id", *named, "verdict.base_failed", "verdict.kept", *further, "verdict.anomaly")


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass the rules, with all their columns.

    Null, empty and blank texts don't pass.
    """
    model = fit_quality_rules(docs.select("doc_id", rule_counts("text").alias("counts")), labels, **options)
    return docs.where(model.verdicts(rule_counts("text"))["kept"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule verdicts on the ``documents`` table, calibrated by ``labels``."""
    return judge_quality(read_table(spark, root, DOCUMENTS), read_table(spark, root, LABELS))
