"""Image decoding, validation and preprocessing.

Decoded images have ``height``, ``width``, ``channels`` and ``pixels``, in row-major, channels-last order.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    isnull,
    lit,
)

from tabulith.operators.batches import from_matrix, to_matrix
from tabulith.operators.constraints import first_violated_rule

ImageDecoder = Callable[[bytes], np.ndarray]

# Luma coefficients in BGR order (ITU-R BT.601).
GREY_WEIGHTS = (0.114, 0.587, 0.299)
MAX_PIXEL = 255


def image_validation_error() -> Column:
    """Return the first validation rule that a row's image violates, or null if it is valid."""
    expected_size = col("height").cast("double") * col("width") * col("channels")
    return first_violated_rule(
        {
            "no_pixels": isnull("pixels"),
            "bad_size": ~((col("height") > 0) & (col("width") > 0)).eqNullSafe(True),
            "bad_channels": ~col("channels").isin(1, 3).eqNullSafe(True),
            "wrong_pixel_count": F.size("pixels") != expected_size,
            "pixel_out_of_range": (array_min("pixels") < 0)
            | (array_max("pixels") > MAX_PIXEL),
            # For an absent value, array_contains returns null if and only if the array contains a null.
            "missing_pixel": isnull(array_contains("pixels", lit(-1).cast("smallint"))),
        }
    )


def _resample(images: np.ndarray, size: int) -> np.ndarray:
    """Resize the last axis by linear interpolation at ``size`` evenly spaced pixel centers."""
    length = images.shape[-1]
    source_coords = np.clip(
        (np.arange(size) + 0.5) * length / size - 0.5, 0, length - 1
    )
    lower_idx = source_coords.astype(int)
    upper_idx = np.minimum(lower_idx + 1, length - 1)
    fraction = source_coords - lower_idx
    return images[..., lower_idx] * (1 - fraction) + images[..., upper_idx] * fraction


def to_tensors(images: DataFrame, size: int) -> DataFrame:
    """Drop invalid images and replace the shape and pixel columns with a ``tensor`` column.

    Each tensor is converted to grayscale, resized to ``size`` x ``size``, scaled to [0, 1] and flattened.
    """

    @arrow_udf("array<double>")
    def preprocess(shapes: pa.Array, pixels: pa.Array) -> pa.Array:
        unique_shapes, shape_ids = np.unique(
            to_matrix(shapes), axis=0, return_inverse=True
        )
        tensors = np.empty((len(pixels), size, size))
        for shape_id, (height, width, channels) in enumerate(unique_shapes):
            row_indices = np.flatnonzero(shape_ids == shape_id)
            batch = to_matrix(pixels.take(row_indices)).reshape(
                -1, height, width, channels
            )
            grayscale = batch @ GREY_WEIGHTS if channels == 3 else batch[..., 0]
            if (height, width) != (size, size):
                grayscale = _resample(
                    _resample(grayscale, size).swapaxes(1, 2), size
                ).swapaxes(1, 2)
            tensors[row_indices] = grayscale
        tensors /= MAX_PIXEL
        tensors[tensors < 1e-9] = 0
        return from_matrix(tensors.reshape(len(pixels), -1))

    shape_columns = ("height", "width", "channels")
    valid_df = images.where(isnull(image_validation_error()))
    return valid_df.withColumn(
        "tensor", preprocess(array(*shape_columns), "pixels")
    ).drop(*shape_columns, "pixels")


def decode_images(files: DataFrame, decoder: ImageDecoder) -> DataFrame:
    """Decode each file's ``content`` with ``decoder`` and replace it with the image columns.

    The decoder must return an array of shape (height, width) or (height, width, channels). Files that
    fail to decode get null pixels, so they are reported as invalid images.
    """
    dim_type = pa.int32()
    image_type = pa.struct(
        {
            "height": dim_type,
            "width": dim_type,
            "channels": dim_type,
            "pixels": pa.list_(pa.int16()),
        }
    )

    def try_decode(content: bytes) -> dict:
        try:
            image = np.atleast_3d(decoder(content))
        except Exception:  # A corrupt file can make a decoder raise any exception type.
            return {}
        return dict(
            zip(image_type.names, [*image.shape, np.ravel(image).astype(np.int16)])
        )

    @arrow_udf(
        "struct<height: int, width: int, channels: int, pixels: array<smallint>>"
    )
    def decode(contents: pa.Array) -> pa.Array:
        return pa.array(
            [try_decode(content.as_py()) for content in contents], image_type
        )

    passthrough_columns = [name for name in files.columns if name != "content"]
    return files.withColumn("_image", decode("content")).select(
        *passthrough_columns, "_image.*"
    )
