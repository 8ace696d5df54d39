"""Labels and reproducible sample assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring of a corpus path that marks a spam mail (case-sensitive).
SPAM_MARKER = "spm"
# Salt and training share of the reproducible holdout split.
HOLDOUT_SEED = 42
TRAIN_PERCENT = 70


def path_label(uri: Column, marker: str = SPAM_MARKER) -> Column:
    """1.0 when ``uri`` contains ``marker`` (case-sensitive), else 0.0.

    The whole path counts: a parent folder holding the marker labels every
    file under it spam, while ``spam.txt`` or ``SPMSG1.txt`` are ham.
    """
    return F.when(uri.contains(marker), F.lit(1.0)).when(uri.isNotNull(), F.lit(0.0))


def md5_bucket(key: Column, modulus: int, seed: int = HOLDOUT_SEED) -> Column:
    """``int(md5(f"{seed}:{key}")[0:8], 16) % modulus`` as a ``bigint``.

    Depends on the key alone, never on partitioning or row order, so a
    split made with it is the same on every run and every cluster.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % modulus


def holdout_side(key: Column, train_percent: int = TRAIN_PERCENT, seed: int = HOLDOUT_SEED) -> Column:
    """``'train'`` for about ``train_percent`` % of keys, else ``'test'``."""
    return F.when(md5_bucket(key, 100, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))
