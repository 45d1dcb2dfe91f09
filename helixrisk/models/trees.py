"""Histogram-based gradient-boosted trees with logistic loss, scored in batches and saved as MLlib models."""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from helixrisk.models.boosting import BoostingSettings, grow_trees, margin_steps
from helixrisk.models.early_stopping import StageScores, compute_stage_metrics
from helixrisk.models.training_set import (
    LARGEST_FLOAT,
    TrainingSet,
    scores_column,
    sigmoid,
)
from helixrisk.models.tree_export import to_mllib_model, extract_trees
from helixrisk.operators.examples import SEED

_VECTOR_COLUMN = "_vector"
# Split thresholds must be finite, so clip features to the float32 range.
_CLIPPED_FEATURES_EXPR = (
    f"transform(features, x -> least(greatest(x, {-LARGEST_FLOAT}), {LARGEST_FLOAT}))"
)

TREE_A = BoostingSettings(trees=400, depth=5, row_share=0.8, feature_share=0.8)
TREE_B = BoostingSettings(trees=500, depth=6, keep_best_stage=True)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble that scores DataFrames with a ``features`` column."""

    model: GBTClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        return cls(GBTClassificationModel.read().session(spark).load(f"{path}/model"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(f"{path}/model")

    @property
    def n_trees(self) -> int:
        return self.model.getNumTrees

    @cached_property
    def _steps(self) -> StageScores:
        """Return a function that computes each tree's margin contribution for a batch.

        MLlib traverses every tree for one row at a time, which has poor CPU cache locality.
        """
        return partial(margin_steps, *extract_trees(self.model))

    def with_probability(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of label 1 as ``output_col``."""
        tree_margins = self._steps
        return rows.drop(output_col).withColumn(
            output_col,
            scores_column(lambda batch: sigmoid(2 * sum(tree_margins(batch)))[:, None])[
                0
            ],
        )

    def stage_aucs(self, rows: DataFrame) -> list[float | None]:
        """Return the exact AUC after each boosting stage, evaluating each tree once per row."""
        tree_margins = self._steps
        metrics = compute_stage_metrics(
            rows,
            lambda batch: (
                sigmoid(2 * margin) for margin in accumulate(tree_margins(batch))
            ),
        )
        return [stage["auc"] for stage in metrics]

    def first(self, trees: int) -> "BoostedTrees":
        """Return the ensemble truncated to its first ``trees`` trees.

        Calls the Scala constructor because PySpark has no equivalent.
        """
        java_model = self.model._java_obj
        jvm = SparkSession.active()._jvm
        trees_and_weights = java_model.trees()[:trees], java_model.treeWeights()[:trees]
        truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(), *trees_and_weights, java_model.numFeatures(), 2
        )
        return BoostedTrees(
            GBTClassificationModel(truncated).setFeaturesCol(_VECTOR_COLUMN)
        )


def fit_boosted_trees(
    train_df: DataFrame,
    settings: BoostingSettings,
    n_rows: int | None = None,
    n_fits: int = 1,
) -> BoostedTrees:
    """Train all ``settings.trees`` trees, fitting each tree's leaves to the residuals of the preceding trees.

    See :func:`grow_trees`.
    """
    params = {
        "featuresCol": _VECTOR_COLUMN,
        "maxIter": settings.trees,
        "maxDepth": settings.depth,
        "stepSize": float(settings.learning_rate),
        "subsamplingRate": float(settings.row_share),
        "featureSubsetStrategy": str(float(settings.feature_share)),
        "maxBins": settings.bins,
        "seed": SEED,
    }
    trees, thresholds = grow_trees(
        train_df.selectExpr("label", f"{_CLIPPED_FEATURES_EXPR} AS features"),
        settings,
        n_rows,
        n_fits,
    )
    return BoostedTrees(
        to_mllib_model(train_df.sparkSession, trees, thresholds, params)
    )


def fit_trees(data: TrainingSet, settings: BoostingSettings) -> BoostedTrees:
    """Fit on the training split and optionally truncate to the earliest stage with the best validation AUC.

    If the validation split is missing a class, AUC is undefined and all trees are kept.
    """
    trees = fit_boosted_trees(data.train, settings, data.n_train)
    aucs = trees.stage_aucs(data.validation) if settings.keep_best_stage else []
    return trees.first(int(np.argmax(aucs)) + 1) if aucs and None not in aucs else trees
