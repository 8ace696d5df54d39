"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
Where the pre-token boundaries of two neighbours agree in the overlap, the text
is divided; the resulting pieces are encoded on their own and joined again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamdex.llm.common import saved
from spamdex.sources.tables import DOCUMENTS, read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CHUNK = 1 << 15  # characters
OVERLAP = 1 << 11
PART = 1 << 20  # characters encoded by one call, which bounds memory


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of ``folder``, by default of the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once per process."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={END_OF_TEXT: len(known)})


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about ``PART`` characters, cut before white space, where pre-tokens always end."""
    start, gap = 0, regex.compile(r"(?<=\S)(?=\s)")
    while len(text) - start > PART and (cut := gap.search(text, start + PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode_text(text: str | None, ranks: bytes, special: bool = False) -> np.ndarray:
    """Token ids; with ``special`` the end-of-text mark in a text is one token, else ordinary text."""
    coder = encoding(ranks)
    encode = (lambda part: coder.encode(part, allowed_special="all")) if special else coder.encode_ordinary
    ids = [np.array(encode(part), np.int32) for part in _parts(text or "")]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def overlapping_chunks(text: str, chunk: int, overlap: int) -> list[str]:
    return [text[at : at + chunk + overlap] for at in range(0, len(text), chunk)]


def boundaries(text: str) -> np.ndarray:
    """Ends of pre-tokens after a character that isn't white space; the text's own end is left out.

    Dividing there changes no match of the split pattern on either side.
    """
    ends = [m.end() for m in regex.finditer(SPLIT, text) if not m[0][-1].isspace()]
    return np.array([e for e in ends if e < len(text)], np.int32)


def _ids(ranks: bytes, text: Column | str) -> Column:
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        coded = [encode_text(t.as_py(), ranks) for t in texts]
        ends = np.cumsum([0, *map(len, coded)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*coded, np.empty(0, np.int32)]))

    return ids(text)


def _lists(arrays: pa.Array) -> Iterator[list[int]]:
    """The arrays of an Arrow column as lists, one at a time."""
    ends, values = arrays.offsets.to_numpy(), arrays.values.to_numpy()
    return (values[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False))


def _encode_long(rows: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """(doc_id, ids) of long texts, encoded piece by piece."""

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([overlapping_chunks(t, chunk, overlap) for t in texts], dtype=object)

    @F.pandas_udf("struct<head: array<int>, tail: array<int>>")
    def edges(texts: pd.Series) -> pd.DataFrame:
        found = [boundaries(t) for t in texts]
        return pd.DataFrame({"head": [b[b < overlap] for b in found], "tail": [b[b >= chunk] - chunk for b in found]})

    numbered = saved(rows.withColumn("row", F.monotonically_increasing_id()), "long-texts")
    parts = saved(numbered.select("row", F.posexplode(cut("text")).alias("part", "chunk")).repartition("row", "part"), "chunks")
    order = Window.partitionBy("row").orderBy("part")
    ends = parts.select("row", "part", edges("chunk").alias("edges")).select("row", "part", "edges.*")
    # The first boundary on which a chunk and the one before it agree. After a
    # pair that never agrees, the rest of the text stays in one piece.
    met = ends.withColumn("start", F.array_min(F.array_intersect("head", F.lag("tail").over(order)))).withColumn(
        "start", F.when(F.col("part") == 0, 0).otherwise(F.col("start"))
    )
    agreed = F.min(F.col("start").isNotNull()).over(order)
    spans = met.withColumn("start", F.when(agreed, F.col("start"))).select(
        "row", "part", "start", F.lead("start").over(order).alias("next"), F.lead("part").over(order).isNull().alias("last"),
        F.count("start").over(order).alias("piece"),
    )
    begin = F.coalesce("start", F.lit(0))
    until = F.when(F.col("last"), F.length("chunk")).otherwise(F.coalesce("next", F.lit(0)) + chunk)
    own = parts.join(spans, ["row", "part"]).select("row", "part", "piece", F.substr("chunk", begin + 1, until - begin).alias("text"))
    pieces = own.groupBy("row", "piece").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("texts"))
    coded = pieces.select("row", "piece", _ids(ranks, F.array_join("texts.text", "")).alias("ids"))
    joined = coded.groupBy("row").agg(F.flatten(F.array_sort(F.collect_list(F.struct("piece", "ids")))["ids"]).alias("ids"))
    return numbered.select("row", "doc_id").join(joined, "row").select("doc_id", "ids")


def encode_documents(docs: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per document: doc_id and ids, the tokens of its whole text.

    Null texts count as empty and have no ids. Repeated rows stay repeated.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk + overlap
    short = texts.where(~is_long).select("doc_id", _ids(ranks, "text").alias("ids"))
    return short.union(_encode_long(texts.where(is_long), ranks, chunk, overlap))


def decode_ids(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that an array of ids stands for, joined without repair of broken characters."""

    @F.arrow_udf("binary")
    def decoded(arrays: pa.Array) -> pa.Array:
        return pa.array([encoding(ranks).decode_bytes(a) for a in _lists(arrays)], pa.binary())

    return decoded(ids)


def token_digests(ids: Column | str, ranks: bytes) -> Column:
    """Struct of n_tokens, ids_sha256 (of the decimal ids) and decoded_sha256 (of the decoded bytes)."""

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(arrays: pa.Array) -> pa.Array:
        coder, sizes, ids_sums, text_sums = encoding(ranks), [], [], []
        for a in _lists(arrays):
            sizes.append(len(a))
            ids_sums.append(hashlib.sha256(" ".join(map(str, a)).encode()).hexdigest())
            text_sums.append(hashlib.sha256(coder.decode_bytes(a)).hexdigest())
        columns = [pa.array(sizes, pa.int64()), pa.array(ids_sums, pa.string()), pa.array(text_sums, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(ids)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with checksums of its ids and of the text they decode to."""
    ranks = read_ranks()
    coded = encode_documents(read_table(spark, root, DOCUMENTS), ranks)
    return coded.select("doc_id", token_digests("ids", ranks).alias("digests")).select("doc_id", "digests.*")
