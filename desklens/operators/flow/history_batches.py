"""Compute trade history features from Arrow batches of sorted series. Runs on executors.

Each rolling window merges the aggregates of short, independently summed chunks. Unlike subtracting
cumulative sums, this prevents an outlier from degrading the precision of later windows.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

_INPUTS = ("_nth", "_flow", "m0", "spread")


def add_history(
    lags: Sequence[int],
    frames: Mapping[int, int],
    depth: int,
    added: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append the ``added`` features and drop ``_nth`` (row number in the series) and ``_flow``.

    ``frames`` maps each window size to its minimum observation count. No feature looks back more
    than ``depth`` trades, so only that many rows are carried over between batches.
    """
    lookback = np.empty((len(_INPUTS), 0))
    for batch in batches:
        batch_inputs = [batch[name].to_numpy(zero_copy_only=False) for name in _INPUTS]
        inputs = np.hstack([lookback, np.array(batch_inputs, float)])
        if not np.all((inputs[0, 1:] == 1) | (np.diff(inputs[0]) == 1)):
            raise ValueError("the trades of a series arrived out of order")
        with np.errstate(all="ignore"):
            features = _compute_features(lags, frames, *inputs)
        feature_arrays = [
            pa.array(features[name][lookback.shape[1] :], from_pandas=True)
            for name in added
        ]
        passthrough = batch.drop_columns(["_nth", "_flow"])
        yield pa.record_batch(
            [*passthrough.columns, *feature_arrays], [*passthrough.schema.names, *added]
        )
        lookback = inputs[:, -depth:]


def _compute_features(
    lags: Sequence[int], frames: Mapping[int, int], *inputs: np.ndarray
) -> dict[str, np.ndarray]:
    """Return feature arrays keyed by name. NaN represents null in both inputs and outputs."""
    row_number, flow, mid, spread = inputs
    chunk_size, features = math.gcd(*frames), {}

    def shift(values: np.ndarray, periods: int) -> np.ndarray:
        return np.where(row_number > periods, np.roll(values, periods), np.nan)

    def get_latest_chunk(values: np.ndarray) -> list[np.ndarray]:
        return [shift(values, periods) for periods in range(chunk_size, 0, -1)]

    for lag in lags:
        features[f"m0_change_{lag}"] = mid - shift(mid, lag)

    mid_changes = get_latest_chunk(mid - shift(mid, 1))
    chunk_stats = (
        *_count_and_sum(get_latest_chunk(flow)),
        *_count_and_sum(get_latest_chunk(spread)),
        *_compute_moments(mid_changes),
    )
    chunk_lags = range(max(frames) // chunk_size)
    lagged_stats = [
        [shift(values, chunk_lag * chunk_size) for chunk_lag in chunk_lags]
        for values in chunk_stats
    ]
    for length, min_periods in frames.items():
        flow_counts, flow_sums, spread_counts, spread_sums, counts, means, variances = (
            stat[: length // chunk_size] for stat in lagged_stats
        )
        # Merge the chunks' central moments to avoid catastrophic cancellation.
        count = _nansum(counts)
        mean = _nansum(n * chunk_mean for n, chunk_mean in zip(counts, means)) / count
        m2 = _nansum(
            n * (v + (chunk_mean - mean) ** 2)
            for n, chunk_mean, v in zip(counts, means, variances)
        )
        volatility = np.where(count < min_periods, np.nan, np.sqrt(m2 / (count - 1)))
        signed_flow = np.where(_nansum(flow_counts) == 0, np.nan, _nansum(flow_sums))
        mean_spread = np.where(
            _nansum(spread_counts) < min_periods,
            np.nan,
            _nansum(spread_sums) / _nansum(spread_counts),
        )
        features |= {
            f"m0_volatility_{length}": volatility,
            f"signed_flow_{length}": signed_flow,
            f"spread_roll_mean_{length}": mean_spread,
        }
    return features


def _nansum(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return sum(np.where(np.isnan(values), 0.0, values) for values in arrays)


def _count_and_sum(arrays: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the element-wise count and sum of non-NaN values."""
    return sum(~np.isnan(values) for values in arrays), _nansum(arrays)


def _compute_moments(
    arrays: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, mean and population variance of non-NaN values, using Welford's algorithm."""
    count = mean = m2 = 0.0
    for values in arrays:
        is_valid = ~np.isnan(values)
        count = count + is_valid
        delta = np.where(is_valid, values - mean, 0.0)
        mean_increment = delta / np.maximum(count, 1)
        mean = mean + mean_increment
        m2 = m2 + delta * (delta - mean_increment)
    return count, _nansum(arrays) / count, m2 / count
