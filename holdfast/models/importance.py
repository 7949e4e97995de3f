"""Permutation importance: the drop in a model's AUC when one feature is shuffled across customers."""

from __future__ import annotations

import logging
import statistics

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import constant, seeded_hash
from holdfast.models.attribution import Explainer
from holdfast.models.churn import VECTOR_COLUMN, ChurnModel, input_array
from holdfast.operators.metrics import roc_auc
from holdfast.operators.ordering import assign_shuffled_positions
from holdfast.runtime import create_literal_df, materialize, choose_num_partitions

log = logging.getLogger(__name__)

N_TOP_FEATURES = 20


def rank_features(
    model: ChurnModel, labelled_df: DataFrame, n_shuffles: int, seed: int
) -> DataFrame:
    """Rank features by the Shapley values of the first fold's trees, falling back to `top_permutation_features`.

    Explanations are only diagnostic, so a failure to compute them must not fail the run that trained the model.
    """
    try:
        return Explainer(
            labelled_df.sparkSession, model.trees[0], model.inputs
        ).importance(labelled_df)
    except Exception as error:
        log.warning(
            "the Shapley values could not be computed, so inputs are ranked by shuffling them: %s",
            error,
        )
        return top_permutation_features(model, labelled_df, n_shuffles, seed)


def top_permutation_features(
    model: ChurnModel, labelled_df: DataFrame, n_shuffles: int, seed: int
) -> DataFrame:
    """Return the top `N_TOP_FEATURES` features by `permutation_importance`."""
    ranking = permutation_importance(model, labelled_df, n_shuffles, seed)
    return ranking.where(F.col("importance_rank") <= N_TOP_FEATURES)


def permutation_importance(
    model: ChurnModel, labelled_df: DataFrame, n_shuffles: int, seed: int
) -> DataFrame:
    """Rank the model's features from 1 by their `mean_auc_drop` on `labelled_df`, breaking ties by name.

    Each shuffle is a uniform permutation of all customers: they are numbered in two independent hash orders
    and joined on position. All features and shuffles are scored in one query plan. A feature that no tree splits on
    cannot change a score, so it is skipped and its drop is 0.
    """
    spark = labelled_df.sparkSession
    replicated_df = labelled_df.select(
        "customer_id",
        "churned",
        input_array(model.inputs).alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(n_shuffles))).alias("shuffle"),
    )
    sort_key = seeded_hash(seed, "permutation", "shuffle", "customer_id")
    shuffled = assign_shuffled_positions(
        replicated_df, sort_key, "customer_id", within=["shuffle"]
    )
    n_customers = shuffled.total("position", 0)
    indexed_df = materialize(shuffled.rows)
    replacements_df = indexed_df.where("shuffle = 0").select(
        "position", F.col("own").alias("donated")
    )

    used_indices = sorted(
        {
            int(i)
            for gbt_model in model.trees
            for i in gbt_model.featureImportances.toArray().nonzero()[0]
        }
    )
    # Shuffle 0 joins every customer to itself (the identity permutation), which gives the baseline.
    permuted_indices = F.when(F.col("shuffle") == 0, F.lit([0])).otherwise(
        constant(used_indices, "array<int>")
    )
    permuted_features = F.expr(
        "concat(slice(own, 1, input), array(donated[input]), slice(own, input + 2, size(own)))"
    )
    permuted_df = (
        indexed_df.join(replacements_df, "position")
        .repartition(
            choose_num_partitions(
                spark, n_customers * n_shuffles * len(used_indices), min_rows=20_000
            ),
            "position",
        )
        .withColumn("input", F.explode(permuted_indices))
        .select(
            "input",
            "shuffle",
            "churned",
            array_to_vector(permuted_features).alias(VECTOR_COLUMN),
        )
    )
    auc_rows = roc_auc(
        model.score_vectors(permuted_df, "score"), ["input", "shuffle"]
    ).collect()

    aucs = {(row.input, row.shuffle): row.auc for row in auc_rows}
    baseline = aucs.get((0, 0))
    auc_drops = dict.fromkeys(model.inputs, None if baseline is None else 0.0)
    if baseline is not None:
        for i in used_indices:
            auc_drops[model.inputs[i]] = statistics.fmean(
                baseline - aucs[i, shuffle + 1] for shuffle in range(n_shuffles)
            )
    ranked_features = sorted(
        auc_drops, key=lambda name: (-(auc_drops[name] or 0.0), name)
    )
    return create_literal_df(
        spark,
        (
            (rank, name, auc_drops[name], baseline, n_customers)
            for rank, name in enumerate(ranked_features, 1)
        ),
        "importance_rank int, feature string, mean_auc_drop double, baseline_auc double, n_test bigint",
    )
