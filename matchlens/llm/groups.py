"""Whole groups of rows inside Arrow tasks, without a call per group from Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def by_group(df: DataFrame, group: str) -> DataFrame:
    """Bring the rows of each group together, in order of the group's number."""
    return df.repartition(group).sortWithinPartitions(group)


def whole_groups(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The rows of each group as a table, also where a group spans several batches."""
    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        keys = table.column(group).to_numpy()
        starts = np.flatnonzero(np.diff(keys)) + 1
        if waiting and waiting[-1].column(group)[0].as_py() != keys[0]:
            yield pa.concat_tables(waiting).combine_chunks()
            waiting = []
        edges = [0, *starts.tolist(), table.num_rows]
        for at, end in zip(edges, edges[1:]):
            waiting.append(table.slice(at, end - at))
            if end < table.num_rows:
                yield pa.concat_tables(waiting).combine_chunks() if len(waiting) > 1 else waiting[0]
                waiting = []
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()
