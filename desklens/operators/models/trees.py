"""MLlib training and batch scoring for the gradient-boosted and random forest classifiers."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from threading import Semaphore
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from desklens.functions.markouts import clip_probability
from desklens.operators.models import tree_batches
from desklens.operators.models.boosting import Boosting
from desklens.operators.models.ensembles import BoostedTrees, Forest, ForestLearner
from desklens.operators.models.examples import Examples
from desklens.operators.models.inputs import Encoder, numeric_features_sql
from desklens.operators.scale.concurrency import map_concurrently

cloudpickle.register_pickle_by_value(tree_batches)

# Candidate model kinds, in tie-break order.
BOOSTED, RANDOM = KINDS = ("boosted", "random")


class Classifier(NamedTuple):
    """A fitted model of one kind for one horizon."""

    tau: int
    kind: str
    model: BoostedTrees | Forest

    @classmethod
    def of(cls, tau: int, kind: str, model: BoostedTrees | Forest) -> "Classifier":
        """Wrap a model and set its column names so that several models can be applied in one pass."""
        model.setFeaturesCol(f"features_{tau}")
        output_column = f"{kind}_output_{tau}"
        if kind == BOOSTED:
            model.setProbabilityCol(output_column).setPredictionCol(
                ""
            ).setRawPredictionCol("")
        else:
            model.setPredictionCol(output_column)
        return cls(tau, kind, model)

    @classmethod
    def fit(
        cls, examples: Examples, tau: int, kind: str, rounds_dir: str
    ) -> "Classifier":
        """Fit a classifier. Boosting checkpoints its rounds to ``rounds_dir`` and resumes from them."""
        if kind == BOOSTED:
            return cls.of(tau, kind, Boosting.run(examples, tau, rounds_dir).model())
        return cls.of(tau, kind, _fit_forest(examples, tau))

    @classmethod
    def load(cls, tau: int, kind: str, path: str) -> "Classifier":
        return cls.of(
            tau, kind, (BoostedTrees if kind == BOOSTED else Forest).load(path)
        )

    def probability(self, leaf_sum: Column) -> Column:
        """Convert a row's summed leaf values to a clipped adverse probability."""
        if self.kind == BOOSTED:
            return clip_probability(1 / (1 + F.exp(-leaf_sum)))
        return clip_probability(leaf_sum / len(self.model.ensemble.trees))


def fit_classifiers(
    examples: Examples, model_specs: Sequence[tuple[int, str]], rounds_dir: str
) -> list[Classifier]:
    """Fit one classifier per ``(tau, kind)``, with concurrency limited by cluster memory.

    Boosting runs many short sequential jobs, each of which waits for all previously queued tasks.
    Forest fits are therefore throttled so that they do not starve the boosting jobs.
    """
    forest_semaphore = Semaphore(examples.forests_at_once)

    def fit(spec: tuple[int, str]) -> Classifier:
        tau, kind = spec
        with forest_semaphore if kind == RANDOM else nullcontext():
            return Classifier.fit(examples, tau, kind, rounds_dir)

    return list(
        map_concurrently(
            examples.rows.sparkSession, fit, model_specs, examples.fits_at_once
        ).values()
    )


def prepare_for_scoring(
    features_df: DataFrame, encoder: Encoder, id_column: str = "trade_id"
) -> DataFrame:
    """Prepare a materialized feature table for scoring, with enough partitions to use every core.

    Series are evenly distributed across its files, so it is only repartitioned if it has too few files.
    """
    cores = features_df.sparkSession.sparkContext.defaultParallelism
    if len(features_df.inputFiles()) < max(cores, 2):
        features_df = features_df.repartition(cores, id_column)
    return encoder.prepare(features_df, id_column)


def apply_to(
    prepared: DataFrame,
    classifiers: Mapping[str, Classifier],
    keep: Sequence[str | Column],
) -> DataFrame:
    """Score prepared rows, returning the ``keep`` columns and a probability column per classifier name.

    Features shared across horizons are passed only once. All features are packed into one array
    column because Spark recomputes the size of each Arrow batch column after every row.
    """
    index_by_sql, ensembles = {}, {}
    for name, (tau, _, model) in classifiers.items():
        feature_indices = [
            index_by_sql.setdefault(sql, len(index_by_sql))
            for sql in numeric_features_sql(tau).values()
        ]
        ensembles[name] = model.ensemble, feature_indices
    feature_array = F.expr(
        "array(" + ", ".join(f"coalesce({sql}, 0D)" for sql in index_by_sql) + ")"
    )
    input_df = prepared.select(
        *keep, feature_array.alias("_inputs"), F.col("hot_place").alias("_hot_place")
    )
    passthrough_schema = input_df.schema[: len(keep)]
    leaf_sum_fields = (StructField(name, DoubleType()) for name in classifiers)
    score_batches = partial(
        tree_batches.add_leaf_sums, passthrough_schema.names, ensembles
    )
    return input_df.mapInArrow(
        score_batches, StructType([*passthrough_schema, *leaf_sum_fields])
    ).withColumns(
        {
            name: classifier.probability(F.col(name))
            for name, classifier in classifiers.items()
        }
    )


def predict(
    features_df: DataFrame,
    encoder: Encoder,
    classifiers: Mapping[str, Classifier],
    keep: Sequence[str | Column],
    id_column: str = "trade_id",
) -> DataFrame:
    """Prepare a feature table and score it with :func:`apply_to`. Use for tables scored only once."""
    return apply_to(
        prepare_for_scoring(features_df, encoder, id_column), classifiers, keep
    )


def _fit_forest(examples: Examples, tau: int) -> Forest:
    settings = examples.settings
    learner = ForestLearner(
        featuresCol=f"features_{tau}",
        labelCol=f"adverse_{tau}",
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        maxBins=settings.forest_bins,
        minInstancesPerNode=settings.forest_leaf_rows,
        featureSubsetStrategy="sqrt",
        bootstrap=False,
        cacheNodeIds=True,
        seed=settings.seed,
    )
    return learner.fit(examples.encoder.with_vectors(examples.rows, [tau]))
