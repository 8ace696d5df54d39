"""Keyed streaming state used by the streaming jobs.

``first_per_key`` passes on, for every key, only its earliest row ever
seen (by an order column), exactly once across micro-batches and
restarts: the state store remembers which keys were emitted, and the
state commits with the batch, so a replayed batch neither loses nor
repeats a row. Rows of one key arriving in the same batch are compared
first, all keys of a partition at once, so batch boundaries do not matter.

``latest_per_key`` keeps, for every key, the greatest version seen so far
(by a tuple of order columns) and emits a key's row whenever a new
version beats the stored one; older or repeated versions emit nothing.

Both keep state per key in Spark's state store, partitioned by key across
the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout


def first_per_key(stream: DataFrame, key: str, order: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Earliest row of each ``key`` by ``order`` (ties: greatest ``tie_break``), emitted once."""
    in_order = [(key, "ascending"), (order, "ascending"), *((c, "descending") for c in tie_break)]

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held).sort_by(in_order)
            codes = pc.dictionary_encode(rows[key].combine_chunks(), null_encoding="encode").indices.to_numpy()
            yield from rows.take(np.unique(codes, return_index=True)[1]).to_batches()

    # One row of each key is left of a batch, so it doesn't matter which one Spark would keep.
    return stream.repartition(key).mapInArrow(earliest, stream.schema).dropDuplicates([key])


def latest_per_key(stream: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Rows that become the newest version of their ``key``.

    ``order`` names integer columns (for instance microsecond timestamps);
    versions compare as tuples of them, and only a strictly greater tuple
    replaces the stored one.
    """
    schema = stream.schema
    order = list(order)
    state_schema = ", ".join(f"o{i} bigint" for i in range(len(order)))

    def emit_newer(keys, batches, state):
        rows = pd.concat(list(batches), ignore_index=True)
        if rows.empty:
            return
        best = rows if len(rows) == 1 else rows.sort_values(order, ascending=False, kind="mergesort").head(1)
        candidate = tuple(int(best.iloc[0][c]) for c in order)
        if state.exists and candidate <= tuple(int(v) for v in state.get):
            return
        state.update(candidate)
        yield best

    return stream.groupBy(key).applyInPandasWithState(
        emit_newer, schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
