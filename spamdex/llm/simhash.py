"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are linked. The 64 bits are split
into blocks so that a close pair agrees on several whole blocks (pigeonhole);
documents meet on those blocks and the bit distance is then verified.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.llm.common import saved, utf8
from spamdex.llm.graph import connected_components
from spamdex.sources.tables import DOCUMENTS, read_table

BITS = 64
HASH_SEED = 42
STEP = 1 << 16  # shingles hashed at once, which bounds memory for long texts


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased words of ``text``; zero if it has none."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(spans), STEP):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[at : at + STEP]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(spans), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint(utf8("text")).alias("fingerprint"))


def block_masks(distance: int, blocks: int) -> list[int]:
    """Signed masks of all choices of ``blocks - distance`` blocks.

    Two fingerprints that differ in at most ``distance`` bits are equal under
    at least one of them.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def nearest_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever lies within ``distance`` bits, one fewer than members at most."""
    links, rest = [], np.unique(members)
    while len(rest):
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.bitwise_count(rest ^ front[0]) <= distance
            links += [(int(x), int(front[0])) for x in rest[near]]
            front, rest = np.concatenate((front[1:], rest[near])), rest[~near]
    return links


def _crowded_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Links within large blocks, found without comparing their members.

    Two fingerprints at distance d have a middle that is at most d // 2 bits
    from one and the rest from the other. Every fingerprint names the middles
    around it, and whoever names a middle is linked to the smallest of the
    closer ones there. The rows grow in proportion to the crowd.
    """
    near, far = distance // 2, distance - distance // 2
    flips = np.array([sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(BITS), n)], np.uint64)
    closer = sum(math.comb(BITS, n) for n in range(near + 1))

    @F.pandas_udf("array<long>")
    def middles(prints: pd.Series) -> pd.Series:
        return pd.Series([(np.uint64(p & (1 << BITS) - 1) ^ flips).view(np.int64) for p in prints.tolist()])

    named = crowd.select("fingerprint", F.posexplode(middles("fingerprint")).alias("place", "middle"))
    centre = named.where(F.col("place") < closer).groupBy("middle").agg(F.min("fingerprint").alias("b"))
    return named.join(centre, "middle").select(F.col("fingerprint").alias("a"), "b").where("a <> b").distinct()


def fingerprint_links(prints: DataFrame, distance: int = 3, blocks: int = 6, crowd_size: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has distinct values in ``fingerprint``. Not every close pair is
    returned, but every close pair is connected by a path of returned links.
    Blocks shared by more than ``crowd_size`` fingerprints take another exact
    way, so no task ever compares more than that many.
    """
    shared = [F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in block_masks(distance, blocks)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*shared)).alias("choice", "block"))
    sizes = saved(keyed.groupBy("choice", "block").agg(F.count("*").alias("size")).where("size > 1"), "blocks")

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def verified(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in nearest_links(np.asarray(g), distance)] for g in groups])

    usual = (
        keyed.join(sizes.where(F.col("size") <= crowd_size), ["choice", "block"])
        .groupBy("choice", "block")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select(F.inline(verified("members")))
    )
    crowded = sizes.where(F.col("size") > crowd_size)
    if crowded.isEmpty():
        return usual
    crowd = keyed.join(crowded, ["choice", "block"]).select("fingerprint").distinct()
    return usual.union(_crowded_links(crowd, distance))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, blocks: int = 6, crowd_size: int = 4096
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, fingerprint (signed long) and
    component_id, the smallest doc_id of the group. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Repeated rows stay
    repeated; a null doc_id is kept but never names a group unless all of the
    group's ids are null. Other columns of ``docs`` are not read.
    """
    rows = saved(fingerprints(docs, shingle_words), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, distance, blocks, crowd_size))
    members = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = saved(members.join(groups, "root").select("fingerprint", "component_id"), "components")
    return rows.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents without their near copies: the smallest doc_id of each group stays.

    Of rows that share the smallest doc_id one stays, and rows without a doc_id
    stay only if their group has no other. All columns of ``docs`` are returned
    as they are.
    """
    # The keys are written down first, since they may differ when computed again.
    rows = saved(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")), "keyed-documents")
    place = F.struct(F.col("doc.doc_id").isNull().alias("nameless"), F.col("doc.doc_id").alias("doc_id"), "key")
    groups = near_duplicates(rows.select(place.alias("doc_id"), F.col("doc.text").alias("text")), shingle_words, distance)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id.key").alias("key"))
    return rows.join(copies, "key", "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, root, DOCUMENTS))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
