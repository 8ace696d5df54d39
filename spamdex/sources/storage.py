"""Where jobs write tables of their own.

Output folders are created under the shared folder named by the session's
``spark.checkpoint.dir`` (or, when that is unset, the session's table
warehouse); every call takes a new, unique sub-folder, so two runs never
share or overwrite output.

Tables that grow by batches or days hold one folder per part. Every attempt to
write a part takes a new folder inside it, and readers use the first one that
was finished, so a part can be written again after a crash and nothing is ever
overwritten or removed.

So that readers need not open more and more parts, :func:`compact_parts` merges
them by levels. A merged part first names the parts that it replaces and counts from
the moment it is finished; if the merge breaks off, the old parts go on counting.
Replaced parts are left in place, and their owner may delete them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spamdex.session import checkpoint_dir

MERGED = "merged-"  # followed by the part's level; all other parts are of level 0
PARTS_PER_LEVEL = 8


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for a table called ``name``."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster; jobs write their tables there")
    return f"{base.rstrip('/')}/spamdex/{name}-{uuid.uuid4().hex}"


def write_part(df: DataFrame, path: str, part: str) -> None:
    """Write ``df`` as ``part`` of the table at ``path``."""
    df.write.parquet(f"{path.rstrip('/')}/{part}/{uuid.uuid4().hex}")


def _listed(spark: SparkSession, path: str) -> list[str]:
    """The folders and files directly under ``path``, none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().toString() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def part_folder(spark: SparkSession, path: str, part: str) -> str | None:
    """Folder of the first finished copy of ``part``, or None."""
    tries = [t for t in _listed(spark, f"{path.rstrip('/')}/{part}") if not t.endswith("/_replaced")]
    return next((t for t in tries if f"{t}/_SUCCESS" in _listed(spark, t)), None)


def _replaced(spark: SparkSession, path: str, names: list[str]) -> set[str]:
    """Names of the parts that finished merged parts stand for."""
    merged = [n for n in names if n.startswith(MERGED) and part_folder(spark, path, n)]
    lists = [f"{path.rstrip('/')}/{n}/_replaced" for n in merged]
    return {r[0] for r in spark.read.text(lists).collect()} if lists else set()


def _names(spark: SparkSession, path: str) -> list[str]:
    return [p.rsplit("/", 1)[1] for p in _listed(spark, path)]


def replaced_parts(spark: SparkSession, path: str) -> set[str]:
    """Names of the parts that merged parts stand for; their folders may be deleted."""
    return _replaced(spark, path, _names(spark, path))


def is_stored(spark: SparkSession, path: str, part: str) -> bool:
    """Whether ``part`` was written to its end, on its own or inside a merged part."""
    return bool(part_folder(spark, path, part)) or part in replaced_parts(spark, path)


def finished_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """Name and folder of every part that makes up the table at ``path``."""
    names = _names(spark, path)
    replaced = _replaced(spark, path, names)
    return {n: folder for n in names if n not in replaced and (folder := part_folder(spark, path, n))}


def compact_parts(spark: SparkSession, path: str, merge: Callable[[list[str], str], None], fan: int = PARTS_PER_LEVEL) -> int:
    """Merge parts as long as ``fan`` of them are of one level; returns the number of merges.

    ``merge`` gets the names of the parts and writes what is left of them as one
    part of the name given, with :func:`write_part`. Only one compaction of a table
    may run at a time; parts may be added meanwhile.
    """
    for done in range(1 << 30):
        levels = defaultdict(list)
        for name in finished_parts(spark, path):
            levels[int(name.split("-")[1]) if name.startswith(MERGED) else 0].append(name)
        full = next((level for level in sorted(levels) if len(levels[level]) >= fan), None)
        if full is None:
            return done
        name = f"{MERGED}{full + 1}-{uuid.uuid4().hex}"
        old = spark.createDataFrame([(n,) for n in levels[full]], "value string")
        old.coalesce(1).write.text(f"{path.rstrip('/')}/{name}/_replaced")
        merge(levels[full], name)
