"""Quantile binning of numeric features, computed once for all boosting rounds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desklens.functions.numbers import finite_or_null, fast_round
from desklens.operators.scale.balance import spread

# Values that match to this many decimals differ only by floating-point error and share a bin.
_DECIMALS = 9


@dataclass(frozen=True)
class Bins:
    """Ascending cut points for each feature. A value's bin is the number of ``cuts`` below it."""

    cuts: list[list[float]]

    @classmethod
    def fit(
        cls, sample_df: DataFrame, features: Column, width: int, most: int
    ) -> "Bins":
        """Fit up to ``most`` bins per element of the ``features`` array, from a bounded sample.

        Cut points are the midpoints between adjacent values. Low-cardinality features get one bin
        per distinct value.
        """
        values = sample_df.select(F.posexplode(features).alias("input", "value"))
        value = finite_or_null(fast_round(F.col("value"), _DECIMALS)).alias("value")
        grouped_values = spread(
            values.select("input", value).dropna(), "input"
        ).groupBy("input", "value")

        value_window = Window.partitionBy("input").orderBy("value")
        full_window = value_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cumulative_count = F.sum("count").over(value_window)
        total = F.sum("count").over(full_window)
        preceding_count = cumulative_count - F.col("count")
        is_bin_boundary = F.floor(most * cumulative_count / total) > F.floor(
            most * preceding_count / total
        )
        candidate_cuts = grouped_values.count().select(
            "input",
            (F.col("value") / 2 + F.lead("value").over(value_window) / 2).alias("cut"),
            (is_bin_boundary | (F.count("*").over(full_window) <= most)).alias(
                "is_wanted"
            ),
        )
        selected_cuts = (
            candidate_cuts.where("is_wanted")
            .groupBy("input")
            .agg(F.sort_array(F.collect_set("cut")))
        )
        cuts_by_feature = dict(selected_cuts.collect())
        return cls(
            [cuts_by_feature.get(feature_index, []) for feature_index in range(width)]
        )

    def of(self, features: Column) -> Column:
        """Return the bin index of each value in the ``features`` array, using binary search."""
        cuts = [np.array(feature_cuts, float) for feature_cuts in self.cuts]

        @F.arrow_udf("array<smallint>")
        def assign_bins(batch: pa.Array) -> pa.Array:
            values = (
                batch.flatten().fill_null(-np.inf).to_numpy().reshape(-1, len(cuts)).T
            )
            bin_indices = np.column_stack([*map(np.searchsorted, cuts, values)]).astype(
                np.int16
            )
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(cuts), bin_indices.ravel()
            )

        return assign_bins(features)

    def threshold(self, feature_index: int, bin_threshold: float) -> float:
        """Convert a threshold on bin indices to the equivalent threshold on raw feature values.

        Features beyond ``cuts`` are not binned, so their thresholds are returned unchanged.
        """
        return (
            self.cuts[feature_index][int(bin_threshold)]
            if feature_index < len(self.cuts)
            else bin_threshold
        )
