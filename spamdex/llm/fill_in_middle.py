"""Rearrange training texts so that a model learns to fill in their middle.

A text is a row of units: runs of ASCII letters and single other characters. Two
places between units, drawn from a hash of the document's id, divide it into
prefix, middle and suffix, which are then written in another order behind marks.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.sources.tables import DOCUMENTS, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# The regex library keeps every repetition of the group, so one match finds all units.
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")


def cut_text(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Number of units, end of the prefix and end of the middle, for two drawn numbers."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    low, high = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, ends[low], ends[high]


def _cuts(text: Column | str, first: Column, second: Column) -> Column:
    @F.arrow_udf("struct<n: long, prefix_end: long, middle_end: long>")
    def cuts(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        rows = zip(texts, firsts, seconds, strict=True)
        found = [cut_text(text.as_py(), first.as_py(), second.as_py()) for text, first, second in rows]
        columns = [pa.array([cut[i] for cut in found], pa.int64()) for i in range(3)]
        return pa.StructArray.from_arrays(columns, ["n", "prefix_end", "middle_end"])

    return cuts(text, first, second)


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars and output.

    ``n`` counts the units. The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first, for ``spm_percent`` of the divided texts) or ``plain``, where
    the output is the text itself and the lengths are null. Plain are
    ``plain_percent`` of the documents, empty texts and texts that hold a mark
    already. Null texts count as empty, and a null doc_id draws like an empty
    one. Repeated rows stay repeated. Other columns of ``docs`` are not read.
    """
    first, second, third, fourth = _draws("doc_id", seed)
    text = F.coalesce("text", F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (third % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(fourth % 100 < spm_percent, "spm").otherwise("psm")
    cut = docs.select("doc_id", text.alias("text")).select("doc_id", "text", form.alias("form"), _cuts("text", first, second).alias("cut"))

    def part(start: Column, end: Column) -> Column:
        return F.substr("text", start + 1, end - start)

    prefix_end, middle_end = F.col("cut.prefix_end"), F.col("cut.middle_end")
    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), prefix_end))
    suffix = F.concat(F.lit(SUFFIX), part(middle_end, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), part(prefix_end, middle_end))
    divided = F.col("form") != "plain"
    output = F.when(~divided, F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    return cut.select(
        "doc_id", "cut.n", "form", F.when(divided, prefix_end).alias("prefix_chars"),
        F.when(divided, middle_end - prefix_end).alias("middle_chars"), output.alias("output"),
    )


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>")  # an empty string comes first
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_infills(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table rearranged, as checksums of each output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, root, DOCUMENTS))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
