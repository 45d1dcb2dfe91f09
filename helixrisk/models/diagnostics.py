"""Model diagnostics: cross-validation on held-out pairs, and feature importance."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    conv,
    count,
    desc,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    regexp_substr,
    row_number,
    sha1,
    substring,
    when,
)

from helixrisk.errors import InvalidInputError
from helixrisk.models.folder import Scorer
from helixrisk.models.training_set import shard_rows
from helixrisk.models.trees import BoostingSettings, fit_boosted_trees
from helixrisk.operators.ensemble import (
    DEFAULT_WEIGHTS,
    Weights,
    decision,
    weighted_score,
)
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.staging import checkpoint_frame, staged, run_concurrently

NUM_FOLDS = 5
# The five fold models only estimate quality, so they use fewer trees and a higher learning rate than released models.
FOLD_BOOSTING_SETTINGS = BoostingSettings(trees=100, depth=4, learning_rate=0.08)


def out_of_fold_scores(
    encoded_df: DataFrame, settings: BoostingSettings = FOLD_BOOSTING_SETTINGS
) -> DataFrame:
    """Add ``fold`` and a ``probability`` from a model trained on the other folds. Folds are grouped by pair."""
    # Derived IDs start with two hex digits; curator-supplied IDs are hashed first.
    hex_prefix = coalesce(
        regexp_substr("row_id", lit("^[0-9a-fA-F]{2}")), substring(sha1("row_id"), 1, 2)
    )
    fold = conv(hex_prefix, 16, 10).cast("int") % NUM_FOLDS
    folds_df = staged(
        encoded_df.select(
            "example_no", "row_id", fold.alias("fold"), "label", "features"
        ),
        by=["fold"],
    )
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    if len(fold_sizes) < 2:
        raise InvalidInputError(
            "Holding out pairs needs labelled examples in at least two folds"
        )
    n_rows = sum(fold_sizes.values())
    sharded_df = shard_rows(folds_df.drop("row_id"), n_rows)

    def score_fold(fold_id: int) -> DataFrame:
        is_held_out = col("fold") == fold_id
        model = fit_boosted_trees(
            sharded_df.filter(~is_held_out),
            settings,
            n_rows - fold_sizes[fold_id],
            len(fold_sizes),
        )
        return model.with_probability(folds_df.filter(is_held_out), "probability")

    scored_dfs = run_concurrently(
        sharded_df.sparkSession,
        *(lambda k=k: score_fold(k) for k in sorted(fold_sizes))
    )
    return reduce(DataFrame.unionByName, scored_dfs).select(
        "example_no", "row_id", "fold", "label", "probability"
    )


def feature_importance(
    examples: DataFrame, scorer: Scorer, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Measure the change in ensemble probability when each feature is replaced by its median, per pair and overall.

    ``importance`` is the mean absolute change, ``mean_effect`` the mean signed change (positive when the actual values
    increase the risk) and ``flip_share`` the fraction of examples whose predicted class changes.
    """
    feature_names = scorer.schema.names
    ensemble_score = weighted_score(weights)
    scored_df = checkpoint_frame(
        scorer.score(examples).select(
            "example_no", *PAIR_KEY, "features", ensemble_score.alias("actual")
        )
    )
    median_exprs = [
        percentile_approx(col("features")[i], 0.5) for i in range(len(feature_names))
    ]
    n_rows, medians = scored_df.agg(count("*"), array(median_exprs)).first()

    masked_idx = col("hidden")
    actual_score = col("actual")
    masked_score = col("without")
    median = lit(medians).cast("array<float>")[masked_idx]
    exploded_df = shard_rows(scored_df, n_rows * len(feature_names)).select(
        "*", posexplode(lit(feature_names)).alias("hidden", "feature")
    )
    # Skip rescoring when the value already equals the median, since the score cannot change.
    is_median = col("features")[masked_idx].eqNullSafe(median)
    masked_values = (
        when(masked_idx == i, median).otherwise(col("features")[i])
        for i in range(len(feature_names))
    )
    masked_df = exploded_df.filter(~is_median).withColumn(
        "features", array(*masked_values)
    )
    base_cols = (*PAIR_KEY, "feature", actual_score)
    effects_df = (
        scorer.score_encoded(masked_df)
        .select(*base_cols, ensemble_score.alias("without"))
        .union(exploded_df.filter(is_median).select(*base_cols, actual_score))
        .groupingSets([[*PAIR_KEY, "feature"], ["feature"]], *PAIR_KEY, "feature")
        .agg(
            count("*").alias("n_examples"),
            avg(F.abs(actual_score - masked_score)).alias("importance"),
            avg(actual_score - masked_score).alias("mean_effect"),
            avg((decision("actual") != decision("without")).cast("int")).alias(
                "flip_share"
            ),
        )
    )
    level = when(isnull("row_id"), "all").otherwise("pair")
    rank = row_number().over(
        Window.partitionBy("row_id").orderBy(desc("importance"), "feature")
    )
    return effects_df.select(level.alias("level"), "*", rank.alias("rank"))
