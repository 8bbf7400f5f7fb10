"""Cutting a series into levels (runs on executors)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

TIE = 1e-9


def best_cuts(values: np.ndarray, penalty: float) -> np.ndarray:
    """Starts of the runs that minimise squared differences from each run's mean plus `penalty` a run.

    Worked out from the end: the best cut of the values from i on is a first run
    followed by the best cut of the rest. Of equally good cuts the one with the
    fewest runs wins, then the one whose first run is shorter.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred * centred))
    cost, runs, end = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    ends = np.zeros(0, np.int64)
    for i in range(n - 1, -1, -1):
        ends = np.append(i + 1, ends)
        spread = np.maximum(squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i), 0)
        total = spread + penalty + cost[ends]
        good = np.flatnonzero(total <= total.min() + TIE)
        pick = good[np.argmin(runs[ends[good]])]
        cost[i], runs[i], end[i] = total[pick], runs[ends[pick]] + 1, ends[pick]
        # If a cut at i is better even without a price, no run from before i goes on to that end.
        ends = ends[total - penalty <= cost[i] + 2 * TIE]
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = end[i]
    return np.array(starts, np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum([len(a) for a in arrays])).astype(np.int32), np.concatenate(arrays))


def cut_batches(batches, penalty: float):
    """Arrow batches of (app_name, dates, ratings) to app_name, dates, where each level starts and its mean."""
    for b in batches:
        if b.num_rows == 0:
            continue
        series = b.column(2)
        offsets, values = series.offsets.to_numpy(), series.values.to_numpy(zero_copy_only=False)
        starts, means = [], []
        for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            ratings = values[first:last]
            cuts = best_cuts(ratings, penalty)
            starts.append(cuts.astype(np.int32))
            means.append(np.array([ratings[i:j].mean() for i, j in zip(cuts.tolist(), [*cuts[1:].tolist(), last - first])]))
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), _lists(starts), _lists(means)], names=["app_name", "dates", "starts", "means"])
