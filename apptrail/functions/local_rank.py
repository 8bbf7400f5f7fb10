"""Row numbers within groups of a sorted partition (runs on executors).

The input of each task is sorted by (group keys, order keys). Rows are
numbered 1, 2, ... within each group as they come, and the task also reports
how many rows of its first and last group it holds, so that groups spanning
several tasks can be continued by the rows of earlier tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def number_batches(batches, group_cols, schema: pa.Schema, partition_id: int):
    prev_key = None
    prev_n = 0
    for b in batches:
        n = b.num_rows
        if n == 0:
            continue
        cols = [b.column(c).to_numpy(zero_copy_only=False) for c in group_cols]
        change = np.zeros(n, dtype=bool)
        change[0] = True
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        first_key = tuple(c[0] for c in cols)
        group = np.cumsum(change) - 1
        starts = np.flatnonzero(change)
        pos = np.arange(n) - starts[group] + 1
        if prev_key is not None and first_key == prev_key:
            pos[group == 0] += prev_n
        prev_key = tuple(c[-1] for c in cols)
        prev_n = int(pos[-1])
        out = b.append_column("local_pos", pa.array(pos.astype(np.int64)))
        out = out.append_column("pid", pa.array(np.full(n, partition_id, dtype=np.int32)))
        yield pa.RecordBatch.from_arrays([out.column(f.name) for f in schema], schema=schema)
