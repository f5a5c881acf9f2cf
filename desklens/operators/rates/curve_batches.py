"""Arrow batches of curve rows in, the same rows with solved arrays out.

Like ``par_equations``, this module is sent to the workers by value.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from desklens.operators.rates import par_equations

# Curves are solved in groups whose working arrays stay near this many numbers.
_GROUP_CELLS = 2_000_000


class Calibration(NamedTuple):
    """One swap curve to solve for every row, from the array column ``quotes``, in percent.

    It adds ``<name>_log_df``, or else ``<name>_failed_node``, the first without a solution. On
    request it adds the refitted ``<name>_refit``, and ``<name>_jacobian``: the derivatives of the
    log discount factors by the decimal rates, as a lower triangle in row order. For each of
    ``moves`` it adds ``<move>_estimate``: their first-order change under the quotes ``<move>_pct``.
    """

    name: str
    quadratic: bool
    quotes: str = "swap_pct"
    refit: bool = False
    jacobian: bool = False
    moves: tuple[str, ...] = ()

    @property
    def outputs(self) -> dict[str, str]:
        """The added columns in order, with their types."""
        wanted = {"log_df": True, "refit": self.refit, "jacobian": self.jacobian}
        arrays = [
            f"{self.name}_{part}" for part, is_wanted in wanted.items() if is_wanted
        ]
        arrays += [f"{move}_estimate" for move in self.moves]
        return {
            f"{self.name}_failed_node": "int",
            **dict.fromkeys(arrays, "array<double>"),
        }


def solve_batches(
    batches: Iterator[pa.RecordBatch], calibrations: Sequence[Calibration]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = []
        for days, members in _group_by_pillar_days(batch["days"]):
            curves = batch.take(members)
            for calibration in calibrations:
                with np.errstate(all="ignore"):
                    columns = list(_solve(calibration, days, curves))
                for name, column in zip(calibration.outputs, columns, strict=True):
                    curves = curves.append_column(name, column)
            groups.append(curves)
        yield pa.concat_batches(groups)


def _group_by_pillar_days(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, list[int]]]:
    """The distinct sets of pillar times in a batch, each with the rows that share it."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    values = column.flatten().to_numpy().astype(float)
    ends = np.cumsum(lengths)
    groups = defaultdict(list)
    for row, (length, end) in enumerate(zip(lengths, ends)):
        groups[values[end - length : end].tobytes()].append(row)
    for key, members in groups.items():
        days = np.frombuffer(key)
        cells = (
            1 + len(days) ** 2 + int(days.max(initial=0)) // par_equations.PERIOD_DAYS
        )
        size = max(1, _GROUP_CELLS // cells)
        for first in range(0, len(members), size):
            yield days, members[first : first + size]


def _solve(
    calibration: Calibration, days: np.ndarray, curves: pa.RecordBatch
) -> Iterator[pa.Array]:
    """The columns of ``calibration.outputs``."""

    def rates_in(column: str) -> np.ndarray:
        percent = curves[column].flatten().to_numpy(zero_copy_only=False)
        return percent.reshape(len(curves), len(days)) / 100

    rates = rates_in(calibration.quotes)
    log_df = par_equations.bootstrap(days, rates, calibration.quadratic)
    solved_nodes = np.isfinite(log_df).cumprod(axis=1).sum(axis=1)
    yield pa.array(solved_nodes, pa.int32(), mask=solved_nodes == len(days))
    yield _to_list_array(log_df)
    if calibration.refit:
        yield _to_list_array(
            par_equations.refit(days, rates, log_df, calibration.quadratic)
        )
    if calibration.jacobian or calibration.moves:
        jacobian = par_equations.log_jacobian(
            days, rates, log_df, calibration.quadratic
        )
        if calibration.jacobian:
            pillars, quotes = np.tril_indices(len(days))
            yield _to_list_array(jacobian[:, pillars, quotes])
        for move in calibration.moves:
            yield _to_list_array(
                np.einsum("cjk,ck->cj", jacobian, rates_in(f"{move}_pct") - rates)
            )


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    """One list per row; null where the row is empty or holds a NaN."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    unusable = np.isnan(values).any(axis=1) | (values.shape[1] == 0)
    return pa.ListArray.from_arrays(offsets, values.ravel(), mask=pa.array(unusable))
