"""Crop imputation for grants with no crop, which the fact loads and cost indicators drop.

Uses a Dirichlet-multinomial model fitted from counts. Within a program, a recipient's score for a
crop is

    recipient's grant count for the crop  +  weight * the crop's share of grants in their canton

and the highest-scoring crop is the prediction. The weight is the strength of the canton prior, as a
pseudo-count of grants. It is also learned: small when recipients tend to repeat a crop, and
otherwise large enough for the canton prior to dominate.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    min_by,
    negative,
    struct,
    when,
)

from fieldgrant.functions.text import first_matching_label, null_if_in
from fieldgrant.operators.joins import skew_join, skew_join_all, scalar
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.programs import UNSPECIFIED
from fieldgrant.sources import store
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse
from fieldgrant.workspace import materialize

log = logging.getLogger(__name__)

CANDIDATE_WEIGHTS = (0.5, 1.0, 2.0, 4.0, 16.0, 1e12)

# One in every N labelled grants is held out from training to measure accuracy.
HOLDOUT_EVERY = 5

HISTORY_KEYS = ["beneficiario_id", "program"]


def _most_common_crop(weight: Column | str) -> Column:
    """Return an aggregate selecting the highest-weighted `crop`, breaking ties alphabetically."""
    return min_by("crop", when(isnotnull("crop"), struct(negative(weight), "crop")))


def _score(weight: float) -> Column:
    return col("grants") + col("share") * weight


def fit(grants: DataFrame, cantons: DataFrame) -> DataFrame:
    """Fit the model on grants with a non-null `crop` and return its predictions.

    Args:
        grants: Grants with `beneficiario_id`, `program` and `crop` columns.
        cantons: Lookup with at most one `canton` per `beneficiario_id`.

    Returns:
        One row per recipient and program in `grants`, with the `predicted_crop` and, for
        comparison, the `baseline_crop` (the canton's most common crop).
    """
    counts = grants.groupBy(*HISTORY_KEYS, "crop").agg(count("*").alias("grants"))
    area = struct("canton", "program").alias("area")
    histories = materialize(
        counts.join(cantons, "beneficiario_id", "left").select("*", area)
    )

    labelled = histories.dropna(subset="crop")
    area_counts = labelled.groupBy("area", "crop").agg(F.sum("grants").alias("n"))
    share = col("n") / F.sum("n").over(Window.partitionBy("area"))
    priors = materialize(area_counts.withColumn("share", share))
    area_modes = priors.groupBy("area").agg(
        *alias_columns(usual_crop=_most_common_crop("n"), usual_share=F.max("share"))
    )
    canton_counts = priors.groupBy("area.canton", "crop").agg(F.sum("n").alias("n"))
    canton_modes = canton_counts.groupBy("canton").agg(
        _most_common_crop("n").alias("canton_crop")
    )
    global_mode = scalar(
        priors.groupBy("crop").agg(F.sum("n").alias("n")), _most_common_crop("n")
    )

    lookups = [
        (priors, ["area", "crop"]),
        (area_modes, "area"),
        (canton_modes, "canton"),
    ]
    features = skew_join_all(histories, lookups, spread_by="beneficiario_id")
    weight = select_best_weight(features, CANDIDATE_WEIGHTS)
    log.info(
        "a canton's crop shares weigh as much as %g of a recipient's own grants", weight
    )

    recipient_crop = when(
        F.max(_score(weight)) >= F.max("usual_share") * weight,
        _most_common_crop(_score(weight)),
    )
    candidates = features.groupBy(*HISTORY_KEYS).agg(
        coalesce(recipient_crop, F.max("usual_crop")).alias("local_crop"),
        F.max("canton_crop").alias("canton_crop"),
    )
    return candidates.select(
        *HISTORY_KEYS,
        coalesce("local_crop", "canton_crop", global_mode).alias("predicted_crop"),
        coalesce("canton_crop", global_mode).alias("baseline_crop"),
    )


def select_best_weight(features: DataFrame, weights: Sequence[float]) -> float:
    """Return the weight with the best leave-one-out accuracy on the training grants, in one pass.

    Leaving a grant out lowers its crop's score by one, so it is predicted correctly only if that
    crop outscores the alternatives by at least one. No refitting is needed.
    """
    history_window = Window.partitionBy(*HISTORY_KEYS)
    max_scores = {
        f"top_{i}": F.max(_score(weight)).over(history_window)
        for i, weight in enumerate(weights)
    }

    def count_correct(max_score_col: str, weight: float) -> Column:
        is_top = _score(weight) == col(max_score_col)
        runner_up_score = greatest(
            F.max(when(~is_top, _score(weight))), F.max("usual_share") * weight
        )
        leave_one_out_score = F.max(
            when(is_top, col("grants") - 1 + col("share") * weight)
        )
        is_correct = (count_if(is_top) == 1) & (leave_one_out_score >= runner_up_score)
        return when(is_correct, F.sum(when(is_top, col("grants")))).alias(max_score_col)

    scored = features.dropna(subset="crop").withColumns(max_scores)
    correct_counts = scored.groupBy(*HISTORY_KEYS).agg(
        *map(count_correct, max_scores, weights)
    )
    totals = correct_counts.agg(*map(F.sum, max_scores)).first()
    return max(zip((total or 0 for total in totals), weights, strict=True))[1]


def missing_crop_prediction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict crops for unlabelled grants and for a holdout set used to evaluate the model.

    Predictions are written to `crop_predictions`. Holdout accuracy is logged alongside that of a
    baseline that predicts each canton's most common crop.
    """
    label = null_if_in(col("tipo_cultivo"), [UNSPECIFIED])
    split = first_matching_label(
        {"unlabelled": label.isNull(), "holdout": col("id") % HOLDOUT_EVERY == 0}
    )
    grants = store.read_grants(spark, data_dir).withColumns(
        {"role": split, "actual_crop": label}
    )
    recipients_with_canton = store.with_canton(
        store.read_recipients(spark, data_dir), read_table(spark, data_dir, "direccion")
    )
    recipient_predictions = fit(
        grants.withColumn("crop", when(isnull("role"), label)),
        recipients_with_canton.select("beneficiario_id", "canton"),
    )
    predictions = skew_join(
        grants.filter(isnotnull("role")),
        materialize(recipient_predictions),
        HISTORY_KEYS,
    ).select("id", "role", "actual_crop", "predicted_crop", "baseline_crop")
    metrics = {
        "held_out": count("actual_crop"),
        "accuracy": avg((col("predicted_crop") == col("actual_crop")).cast("int")),
        "baseline_accuracy": avg(
            (col("baseline_crop") == col("actual_crop")).cast("int")
        ),
    }
    with Warehouse(spark, warehouse_dir).update() as txn:
        result = txn.replace(
            "crop_predictions", predictions, metrics, ["baseline_crop"]
        )
    log.info("crop prediction: %s", result.metrics)
    return txn.read("crop_predictions")
