"""Tests for image tensors (against a per-pixel reference) and neural networks (against NumPy and holdout images)."""

import io
import itertools

import numpy as np
import pytest

from tabulith.operators import batches
from tabulith.operators.networks import DenseNetwork, apply_model, softmax
from tabulith.plans.digits import classifier, scoring
from tests.comparing import assert_rows_equal, records


def image_to_tensor(image: dict) -> list[float] | None:
    height = image["height"]
    width = image["width"]
    channels = image["channels"]
    pixels = image["pixels"] or []
    if (
        min(height, width) <= 0
        or channels not in (1, 3)
        or len(pixels) != height * width * channels
    ):
        return None
    if not set(pixels) <= set(range(256)):
        return None

    def greyscale_at(row: int, column: int) -> float:
        start = (min(row, height - 1) * width + min(column, width - 1)) * channels
        channel_weights = (0.114, 0.587, 0.299) if channels == 3 else (1,)
        return sum(
            weight * pixels[start + channel]
            for channel, weight in enumerate(channel_weights)
        )

    def interpolation_weights(
        target_idx: int, source_size: int
    ) -> list[tuple[int, float]]:
        lower_idx, fraction = divmod(
            min(max((target_idx + 0.5) * source_size / 28 - 0.5, 0), source_size - 1), 1
        )
        return [(int(lower_idx), 1 - fraction), (int(lower_idx) + 1, fraction)]

    return [
        sum(
            wy * wx * greyscale_at(y, x)
            for y, wy in interpolation_weights(row, height)
            for x, wx in interpolation_weights(column, width)
        )
        / 255
        for row, column in itertools.product(range(28), repeat=2)
    ]


def random_network(*layer_sizes: int) -> DenseNetwork:
    sample_normal = np.random.default_rng(0).normal
    layers = [
        (sample_normal(0, 0.1, shape), sample_normal(0, 0.1, shape[1]))
        for shape in itertools.pairwise(layer_sizes)
    ]
    return DenseNetwork.from_layers(layers)


@pytest.fixture(scope="module")
def tensors(data_dir) -> dict[int, list[float] | None]:
    return {
        image["image_id"]: image_to_tensor(image)
        for image in records(data_dir, "digit_images")
    }


def test_converts_valid_images_to_tensors_and_reports_invalid_images(
    spark, data_dir, store, tensors
):
    assert_rows_equal(
        scoring.run_tensor_preparation(spark, data_dir, store.root),
        [row for row in tensors.items() if row[1]],
    )
    assert_rows_equal(
        store.read("invalid_images").select("image_id"),
        [(image_id,) for image_id in tensors if not tensors[image_id]],
    )


def test_extracts_features_from_selected_hidden_layer(spark, data_dir, tensors):
    network = random_network(784, 9, 6, 3)
    (w1, b1), (w2, b2), _ = network.layers()
    expected = [
        (image_id, list(((x @ w1 + b1).clip(0) @ w2 + b2).clip(0)))
        for image_id, x in tensors.items()
        if x
    ]
    assert_rows_equal(
        scoring.extract_hidden_features(
            scoring.read_images(spark, data_dir), network, layer=2
        ),
        expected,
    )


def test_scoring_returns_top_two_classes_for_png_files(spark, data_dir, tensors):
    network, expected = random_network(784, 3), []
    for image in records(data_dir, "digit_images"):
        if image["file_name"].endswith(".png") and (
            tensor := tensors[image["image_id"]]
        ):
            ranked = sorted(
                zip(softmax(network(np.array([tensor])))[0], "abc"), reverse=True
            )
            expected += [
                (image["image_id"], rank, *ranked[rank - 1][::-1]) for rank in (1, 2)
            ]
    assert_rows_equal(
        scoring.score_images(
            scoring.read_images(spark, data_dir), network, ["a", "b", "c"]
        ),
        expected,
    )


def test_scores_folder_with_custom_decoder_and_breaks_ties_by_class_order(
    spark, tmp_path
):
    np.save(tmp_path / "colour.npy", np.full((3, 5, 3), 255))
    (tmp_path / "damaged.npy").write_bytes(b"made up for the test")
    (tmp_path / "other.txt").write_text("not an image")
    images_df = scoring.read_image_folder(
        spark, str(tmp_path), lambda content: np.load(io.BytesIO(content)), ".npy"
    )
    scores_df = scoring.score_images(
        images_df, lambda batch: batch[:, :4], ["a", "b", "c", "d"], ".npy"
    )
    assert_rows_equal(
        scores_df,
        [
            (f"{tmp_path.name}/colour.npy", 1, "a", 0.25),
            (f"{tmp_path.name}/colour.npy", 2, "b", 0.25),
        ],
    )
    assert_rows_equal(
        scoring.invalid_images(images_df).drop("image_id"),
        [("damaged.npy", "no_pixels")],
    )


def test_classifier_meets_minimum_accuracy_on_five_thousand_images(spark, sample_root):
    train, validation = sorted(
        classifier.digit_training_metrics(spark, str(sample_root / "sf0.1")).collect()
    )
    assert (
        train.images + validation.images
        == train.labelled_images
        == validation.labelled_images
        >= 5000
    )
    for split in (train, validation):
        assert split.correct / split.images == split.accuracy >= 0.85
        assert (1 - split.accuracy) * np.log(2) <= split.cross_entropy < np.log(10)


def test_metrics_are_null_without_training_images(spark, folder_of):
    metrics_df = classifier.digit_training_metrics(spark, folder_of(digit_images=[]))
    assert_rows_equal(
        metrics_df, [(name, 0, 0, 0, None, None) for name in ("train", "validation")]
    )


def test_classifier_learns_and_saved_model_reproduces_predictions(
    spark, larger_dir, store
):
    labels = {
        image["image_id"]: image["digit"]
        for image in records(larger_dir, "digit_images")
    }
    rows = classifier.run_digit_training(spark, larger_dir, store.root).collect()
    for row in rows:
        assert sum(row.probabilities) == pytest.approx(
            1
        ) and row.predicted == np.argmax(row.probabilities)
        assert (row.split_name == "unlabelled") == (labels[row.image_id] is None)

    is_correct = [
        row.predicted == labels[row.image_id]
        for row in rows
        if row.split_name == "validation"
    ]
    assert np.mean(is_correct) > 0.75
    metrics_df = (
        store.read("digit_metrics")
        .where("split_name = 'validation'")
        .select("images", "accuracy")
    )
    assert_rows_equal(metrics_df, [(len(is_correct), np.mean(is_correct))])

    rescored_df = classifier.run_digit_labelling(spark, larger_dir, store.root).select(
        "image_id", "probabilities"
    )
    assert_rows_equal(rescored_df, [(row.image_id, row.probabilities) for row in rows])


@pytest.fixture
def blank_scans(folder_of, monkeypatch) -> str:
    """Return a folder of 80 blank images and patch inference to fail on batches of more than three."""

    def apply_with_batch_limit(model, inputs):
        def guarded_model(batch):
            if len(batch) > 3:
                raise MemoryError(f"{len(batch)} images at once.")
            return model(batch)

        return apply_model(guarded_model, inputs)

    monkeypatch.setattr(batches, "WIDE_ROWS_PER_BATCH", 3)
    monkeypatch.setattr(classifier, "apply_model", apply_with_batch_limit)
    return folder_of(
        digit_images=[
            (image_id, f"{image_id}.png", 1, 1, 1, [0]) for image_id in range(80)
        ]
    )


def test_training_scores_in_small_batches_and_leaves_session_config_unchanged(
    spark, blank_scans, store
):
    assert classifier.run_digit_training(spark, blank_scans, store.root).count() == 80
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_saved_model_labels_images_in_small_batches(spark, blank_scans, store):
    classifier.run_digit_training(spark, blank_scans, store.root)
    assert classifier.run_digit_labelling(spark, blank_scans, store.root).count() == 80
