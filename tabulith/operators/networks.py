"""Dense neural networks: training with gradients aggregated by Spark, and batch inference with any model."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tabulith.functions import ColumnOrName
from tabulith.operators.batches import from_matrix, to_matrix

# Maps a matrix with one input per row to a matrix with one output per row.
BatchModel = Callable[[np.ndarray], np.ndarray]

_ACTIVATIONS = {
    "relu": lambda x: np.maximum(x, 0),
    "sigmoid": lambda x: (1 + np.tanh(x / 2)) / 2,
}


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def apply_model(model: BatchModel, inputs: ColumnOrName) -> Column:
    """Apply the model to an array column, one Arrow batch at a time."""

    @arrow_udf("array<double>")
    def model_output(batch: pa.Array) -> pa.Array:
        return from_matrix(np.asarray(model(to_matrix(batch)), dtype=np.float64))

    return model_output(inputs)


def top_k_classes(
    model: BatchModel, inputs: ColumnOrName, class_names: Sequence[str], k: int
) -> Column:
    """Return an array of ``(place, class_name, probability)`` for the ``k`` classes with the highest logits.

    Logits are compared after rounding to seven decimals. Ties are broken by the order of ``class_names``.
    """

    @arrow_udf("array<struct<place: int, class_name: string, probability: double>>")
    def predict_top_k(batch: pa.Array) -> pa.Array:
        logits = np.asarray(model(to_matrix(batch)), dtype=np.float64)
        top_indices = np.argsort(-logits.round(7), axis=1, kind="stable")[:, :k]
        ranks = np.tile(
            np.arange(1, top_indices.shape[1] + 1, dtype=np.int32), len(top_indices)
        )
        probabilities = np.take_along_axis(softmax(logits), top_indices, axis=1)
        fields = [
            ranks,
            pa.array(class_names).take(top_indices.ravel()),
            probabilities.ravel(),
        ]
        predictions = pa.StructArray.from_arrays(
            fields, ["place", "class_name", "probability"]
        )
        return pa.ListArray.from_arrays(from_matrix(top_indices).offsets, predictions)

    return predict_top_k(inputs)


@dataclass(frozen=True)
class DenseNetwork:
    """A fully connected network that applies ``activation`` after every layer except the last.

    ``sizes`` lists the layer sizes, starting with the input layer. ``parameters`` holds each layer's
    weights in row-major order, followed by its biases.
    """

    sizes: tuple[int, ...]
    parameters: np.ndarray
    activation: Literal["relu", "sigmoid"] = "relu"

    @classmethod
    def from_layers(
        cls, layers: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> "DenseNetwork":
        """Build a network from each layer's weights, of shape ``(n_inputs, n_outputs)``, and biases."""
        sizes = (len(layers[0][0]), *(len(biases) for _, biases in layers))
        return cls(
            sizes,
            np.concatenate(
                [np.ravel(params) for layer in layers for params in layer], dtype=float
            ),
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "DenseNetwork":
        """Load a network serialised by ``to_table``."""
        row = df.first()
        return cls(tuple(row.sizes), np.array(row.parameters), row.activation)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the network to a single-row DataFrame."""
        return spark.createDataFrame(
            pa.table({name: [value] for name, value in vars(self).items()})
        )

    def layers(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each layer's weights and biases as views of ``parameters``."""
        offset = 0
        for n_inputs, n_outputs in itertools.pairwise(self.sizes):
            params = self.parameters[
                offset : offset + (n_inputs + 1) * n_outputs
            ].reshape(n_inputs + 1, n_outputs)
            yield params[:-1], params[-1]
            offset += params.size

    def activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the inputs, followed by the output of every layer."""
        outputs = [inputs]
        for layer, (weights, biases) in enumerate(self.layers(), start=1):
            linear = outputs[-1] @ weights + biases
            outputs.append(
                linear
                if layer == len(self.sizes) - 1
                else _ACTIVATIONS[self.activation](linear)
            )
        return outputs

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        """Return the logits for a batch of inputs."""
        return self.activations(inputs)[-1]


def layer_output(network: DenseNetwork, layer: int, inputs: ColumnOrName) -> Column:
    """Return the output of a layer (1-based), with near-zero floating-point noise set to 0."""

    def compute_output(batch: np.ndarray) -> np.ndarray:
        values = network.activations(batch)[layer]
        return np.where(np.abs(values) < 1e-9, 0.0, values)

    return apply_model(compute_output, inputs)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each iteration is one full-batch L-BFGS step."""

    iterations: int = 60
    tolerance: float = 1e-4
    seed: int = 42


def train_network(
    examples: DataFrame, sizes: Sequence[int], config: TrainingConfig = TrainingConfig()
) -> DenseNetwork:
    """Fit a classifier with sigmoid activations on ``(tensor, label)`` rows with 0-based labels.

    If ``examples`` is empty, the returned network assigns equal probability to every class.
    """
    if examples.isEmpty():
        parameters = np.zeros(
            sum(
                (n_inputs + 1) * n_outputs
                for n_inputs, n_outputs in itertools.pairwise(sizes)
            )
        )
    else:
        estimator = MultilayerPerceptronClassifier(
            layers=list(sizes),
            maxIter=config.iterations,
            tol=config.tolerance,
            seed=config.seed,
        )
        model = estimator.fit(
            examples.select(array_to_vector(col("tensor")).alias("features"), "label")
        )
        parameters = model.weights.toArray()
    return DenseNetwork(tuple(sizes), parameters, "sigmoid")
