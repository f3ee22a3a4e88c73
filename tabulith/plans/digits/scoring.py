"""Image preprocessing and batch inference with a caller-supplied model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, inline, isnotnull

from tabulith.operators.images import (
    ImageDecoder,
    decode_images,
    image_validation_error,
    to_tensors,
)
from tabulith.operators.networks import (
    BatchModel,
    DenseNetwork,
    layer_output,
    top_k_classes,
)
from tabulith.sources.files import read_binary_files
from tabulith.sources.store import Store
from tabulith.sources.tables import read_table, spread
from tabulith.sources.workspace import new_scratch_path

IMAGE_SIZE = 28
DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``digit_images`` table of decoded images from ``data_dir``."""
    return spread(read_table(spark, data_dir, "digit_images"), "image_id")


def read_image_folder(
    spark: SparkSession, image_dir: str, decoder: ImageDecoder, extension: str = ".png"
) -> DataFrame:
    """Read and decode the files with the given extension. Each ``image_id`` is ``<folder>/<file_name>``."""
    files = read_binary_files(spark, image_dir, extension)
    return decode_images(
        files.withColumn("image_id", concat_ws("/", "folder", "file_name")), decoder
    )


def invalid_images(images: DataFrame) -> DataFrame:
    """Return the images that cannot be converted to tensors, with the validation error in ``defect``."""
    return images.select(
        "image_id", "file_name", image_validation_error().alias("defect")
    ).where(isnotnull("defect"))


def score_images(
    images: DataFrame,
    model: BatchModel,
    class_names: Sequence[str],
    extension: str = ".png",
    k: int = 2,
) -> DataFrame:
    """Return the top ``k`` predicted classes for each valid image with the given extension.

    ``model`` maps a batch of tensors to one logit per class name.
    """
    tensors = to_tensors(images.where(col("file_name").endswith(extension)), IMAGE_SIZE)
    return tensors.select(
        "image_id", inline(top_k_classes(model, "tensor", class_names, k))
    )


def extract_hidden_features(
    images: DataFrame, network: DenseNetwork, layer: int
) -> DataFrame:
    """Return the output of the given network ``layer`` (1-based) for each valid image."""
    return to_tensors(images, IMAGE_SIZE).select(
        "image_id", layer_output(network, layer, "tensor").alias("features")
    )


def run_tensor_preparation(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Convert images to tensors and publish ``digit_tensors`` and ``invalid_images``."""
    images = read_images(spark, input_dir)
    tensors = to_tensors(images, IMAGE_SIZE).select("image_id", "tensor")
    tables = {"digit_tensors": tensors, "invalid_images": invalid_images(images)}
    return Store(spark, output_dir).replace_all(tables)["digit_tensors"]


def digit_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid image as a 28x28 greyscale tensor with values in [0, 1]."""
    return run_tensor_preparation(spark, data_dir, new_scratch_path(spark))
