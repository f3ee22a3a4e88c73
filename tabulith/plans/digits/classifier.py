"""Training and inference for a dense neural network digit classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from tabulith.functions.draws import holdout_split
from tabulith.functions.numeric import argmax
from tabulith.operators.batches import small_batches
from tabulith.operators.images import to_tensors
from tabulith.operators.joins import join_group_summary
from tabulith.operators.metrics import metric_for_split, negative_log_likelihood
from tabulith.operators.networks import (
    DenseNetwork,
    apply_model,
    softmax,
    train_network,
)
from tabulith.operators.reshape import literal_table
from tabulith.plans.digits.scoring import DIGIT_NAMES, IMAGE_SIZE, read_images
from tabulith.sources.store import Store
from tabulith.sources.workspace import checkpoint, new_scratch_path

SEED = 42
VALIDATION_FRACTION = 0.3
LAYER_SIZES = (IMAGE_SIZE * IMAGE_SIZE, 64, len(DIGIT_NAMES))
MIN_TASKS = 8
IMAGES_PER_TASK = 50_000


def classify(tensors: DataFrame, network: DenseNetwork) -> DataFrame:
    """Replace each image's ``tensor`` with its ``predicted`` digit and the ten class ``probabilities``."""
    probabilities = apply_model(lambda batch: softmax(network(batch)), "tensor")
    scored_df = tensors.withColumn("probabilities", probabilities).drop("tensor")
    return scored_df.select(
        *scored_df.columns[:-1],
        argmax("probabilities").alias("predicted"),
        "probabilities",
    )


def metrics_by_split(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and mean cross-entropy for the 'train' and 'validation' splits.

    Both metrics are null if there are no training images.
    """
    metrics = predictions.where(col("split_name") != "unlabelled").groupBy("split_name")
    metrics = metrics.agg(
        count("*").alias("images"),
        count_if(col("predicted") == col("digit")).alias("correct"),
        avg(negative_log_likelihood(col("probabilities")[col("digit")])).alias(
            "cross_entropy"
        ),
    )
    split_names = literal_table(
        predictions.sparkSession, [["train"], ["validation"]], "split_name string"
    )
    splits = checkpoint(
        split_names.join(metrics, "split_name", "left").fillna(0, ["images", "correct"])
    )
    has_training_data = col("train_images") > 0
    return join_group_summary(
        splits,
        splits.agg(
            F.sum("images").alias("labelled_images"),
            metric_for_split("train", "images"),
        ),
    ).select(
        "split_name",
        "labelled_images",
        "images",
        "correct",
        when(has_training_data, try_divide("correct", "images")).alias("accuracy"),
        when(has_training_data, col("cross_entropy")).alias("cross_entropy"),
    )


def run_digit_training(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Train on 70% of the labelled images and classify all images.

    Publishes ``digit_model``, ``digit_predictions`` and ``digit_metrics``, which holds the accuracy
    and mean cross-entropy for the training and validation splits.
    """
    is_labelled = col("digit").between(0, len(DIGIT_NAMES) - 1)
    split_name = holdout_split(
        is_labelled, ["image_id"], VALIDATION_FRACTION, SEED, held_out="validation"
    )
    images = (
        read_images(spark, input_dir)
        .drop("file_name")
        .withColumn("split_name", split_name)
    )
    # MLlib averages the gradient over blocks of rows, so partitioning and row order must not depend on the cluster.
    num_partitions = max(MIN_TASKS, images.count() // IMAGES_PER_TASK)
    with small_batches(spark):
        tensors = checkpoint(
            to_tensors(
                images.repartition(num_partitions, "image_id").sortWithinPartitions(
                    "image_id"
                ),
                IMAGE_SIZE,
            )
        )
    train_df = tensors.where(col("split_name") == "train").withColumnRenamed(
        "digit", "label"
    )
    network = train_network(train_df, LAYER_SIZES)

    store = Store(spark, output_dir)
    tables = {
        "digit_model": network.to_table(spark),
        "digit_predictions": classify(tensors, network),
    }
    with small_batches(spark):
        predictions = store.replace_all(tables)["digit_predictions"]
    store.replace("digit_metrics", metrics_by_split(predictions))
    return predictions.drop("digit")


def run_digit_labelling(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Classify new images with the ``digit_model`` saved in ``output_dir`` and publish ``labelled_digits``."""
    store = Store(spark, output_dir)
    network = DenseNetwork.from_table(store.read("digit_model"))
    tensors = to_tensors(read_images(spark, input_dir).drop("digit"), IMAGE_SIZE)
    with small_batches(spark):
        return store.replace("labelled_digits", classify(tensors, network))


def digit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network and return its predicted digit for each image, including unlabelled ones."""
    return run_digit_training(spark, data_dir, new_scratch_path(spark))


def digit_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network and return its training and validation metrics."""
    store = Store(spark, new_scratch_path(spark))
    run_digit_training(spark, data_dir, store.root)
    return store.read("digit_metrics")
