"""Evaluation metrics for regression and classification.

Classification metrics expect an ``actual`` column and either ``predicted`` or ``probability``. An optional
``weight`` column gives the number of samples each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tabulith.functions.numeric import log1p_or_zero, ratio_or_zero
from tabulith.operators.joins import join_group_summary, broadcast_if_small
from tabulith.operators.ordering import running_totals
from tabulith.operators.reshape import explode_variants, literal_table
from tabulith.sources.workspace import checkpoint

# Probabilities are clipped this far from 0 and 1, so a confident misprediction has a finite log loss.
PROBABILITY_CLIP = 1e-7

SCORES = ("precision_score", "recall_score", "f1_score")


def _weight(df: DataFrame) -> Column:
    return col("weight") if "weight" in df.columns else lit(1)


def _amount_if(condition: Column, amount: Column) -> Column:
    return when(condition, amount).otherwise(0)


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse``, ``r2`` and ``rmsle`` per group.

    ``r2`` is null when the actual values are constant. ``rmsle`` treats undefined logarithms as 0.
    """
    error = col(predicted).cast("double") - col(actual)
    log_error = log1p_or_zero(predicted) - log1p_or_zero(actual)
    mse = avg(error * error)
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
        sqrt(avg(log_error * log_error)).alias("rmsle"),
    )


def metric_for_split(split: str, metric: str) -> Column:
    """Build an aggregate ``<split>_<metric>`` that takes ``metric`` from the group's row with that ``split_name``."""
    return F.max(when(col("split_name") == split, col(metric))).alias(
        f"{split}_{metric}"
    )


def negative_log_likelihood(probability: Column) -> Column:
    """Return the negative log of the clipped probability of the true class. Its mean is the log loss."""
    return -log(
        least(greatest(probability, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP))
    )


def binary_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``cases``, ``positives``, ``accuracy``, ``error``, ``precision`` and ``recall`` per group (0/1 labels)."""
    weight = _weight(df)
    is_correct = col("actual") == col("predicted")
    is_positive = col("actual") == 1
    is_predicted_positive = col("predicted") == 1

    def weighted_count(condition: Column) -> Column:
        return F.sum(_amount_if(condition, weight))

    return df.groupBy(*by).agg(
        F.sum(weight).alias("cases"),
        weighted_count(is_positive).alias("positives"),
        (weighted_count(is_correct) / F.sum(weight)).alias("accuracy"),
        ((F.sum(weight) - weighted_count(is_correct)) / F.sum(weight)).alias("error"),
        ratio_or_zero(
            weighted_count(is_correct & is_positive),
            weighted_count(is_predicted_positive),
        ).alias("precision"),
        ratio_or_zero(
            weighted_count(is_correct & is_positive), weighted_count(is_positive)
        ).alias("recall"),
    )


def confusion_matrix(df: DataFrame) -> DataFrame:
    """Count the ``cases`` for each observed pair of actual and predicted class."""
    return df.groupBy("actual", "predicted").agg(F.sum(_weight(df)).alias("cases"))


def classification_report(
    confusion_df: DataFrame, classes: Sequence[str | int] = ()
) -> DataFrame:
    """Compute per-class support, precision, recall and F1, their 'macro' and 'weighted' averages, and accuracy.

    Every class in the confusion matrix gets a row. Each class in ``classes`` gets a row even if it never
    occurs, plus a ``predicted_<class>`` column that breaks down each row's support. Division by zero gives 0.
    """
    if classes:
        zero_count_rows = [(name, name, 0) for name in classes]
        schema = confusion_df.schema.toNullable().toDDL()
        confusion_df = confusion_df.union(
            literal_table(confusion_df.sparkSession, zero_count_rows, schema)
        )
    cases = col("cases")
    is_actual = col("is_actual")
    unpivoted_labels = explode_variants(
        {"class_name": col(name).cast("string"), "is_actual": name == "actual"}
        for name in ("actual", "predicted")
    )
    support = F.sum(_amount_if(is_actual, cases))
    predicted_count = F.sum(_amount_if(~is_actual, cases))

    def count_predicted_as(label: Column | str | int) -> Column:
        return F.sum(_amount_if(is_actual & (col("predicted") == label), cases))

    true_positives = count_predicted_as(col("actual"))
    counts = {
        "support": support,
        **{f"predicted_{name}": count_predicted_as(name) for name in classes},
    }
    per_class_df = checkpoint(
        confusion_df.select("*", unpivoted_labels)
        .where(isnotnull("class_name"))
        .groupBy("class_name")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            ratio_or_zero(true_positives, predicted_count).alias("precision_score"),
            ratio_or_zero(true_positives, support).alias("recall_score"),
            ratio_or_zero(2 * true_positives, support + predicted_count).alias(
                "f1_score"
            ),
        )
    )

    def weighted_avg(score: str) -> Column:
        return ratio_or_zero(F.sum(col(score) * col("support")), F.sum("support"))

    def build_avg_row(name: str, avg_fn) -> Column:
        totals = [coalesce(F.sum(count), lit(0)).alias(count) for count in counts]
        return struct(
            lit(name).alias("class_name"),
            *totals,
            *[avg_fn(score).alias(score) for score in SCORES],
        )

    averages_df = per_class_df.agg(
        array(
            build_avg_row("macro", avg), build_avg_row("weighted", weighted_avg)
        ).alias("means")
    )
    accuracy_df = per_class_df.agg(weighted_avg("recall_score").alias("accuracy"))
    return join_group_summary(
        per_class_df.unionByName(averages_df.select(inline("means"))), accuracy_df
    )


def roc_points(
    df: DataFrame, by: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Compute the exact ROC curve per group for 0/1 labels, with one point per distinct ``score``.

    Returns ``(*by, point_no, threshold, tpr, fpr, area)``, numbered by descending score. ``threshold``
    is the point's probability, and ``area`` is its trapezoidal contribution to the AUC. ``tpr`` is null
    if the group has no positives, and ``fpr`` is null if it has no negatives.
    """
    weight = _weight(df)
    score_counts = df.groupBy(*by, col(score).alias("_score")).agg(
        F.max("probability").alias("threshold"),
        F.sum(_amount_if(col("actual") == 1, weight)).alias("positives"),
        F.sum(_amount_if(col("actual") == 0, weight)).alias("negatives"),
    )
    increments = {
        "point_no": lit(1),
        "hits": col("positives"),
        "false_alarms": col("negatives"),
    }
    midpoint_tpr = try_divide(col("hits") - col("positives") / 2, "hits_total")
    return running_totals(score_counts, by, [desc("_score")], increments).select(
        *by,
        "point_no",
        "threshold",
        try_divide("hits", "hits_total").alias("tpr"),
        try_divide("false_alarms", "false_alarms_total").alias("fpr"),
        (midpoint_tpr * try_divide("negatives", "false_alarms_total")).alias("area"),
    )


def area_under_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``auc`` per group: the probability that a positive outscores a negative, with ties counting half."""
    return points.groupBy(*by).agg(F.sum("area").alias("auc"))


def roc_report(
    df: DataFrame, by: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Return ``roc_points`` with the group's ``auc`` and ``log_loss`` on every row."""
    points = checkpoint(roc_points(df, by, score))
    likelihood = when(col("actual") == 1, col("probability")).otherwise(
        1 - col("probability")
    )
    weight = _weight(df)
    losses = df.groupBy(*by).agg(
        (F.sum(weight * negative_log_likelihood(likelihood)) / F.sum(weight)).alias(
            "log_loss"
        )
    )
    return join_group_summary(
        points,
        broadcast_if_small(
            join_group_summary(area_under_curve(points, by), losses, by)
        ),
        by,
    ).drop("area")
