"""Feed-forward classifier with data-parallel training by parameter averaging (McDonald, Hall and Mann, 2010).

Each shard runs Adam over its next block of rows, starting from the shared weights and moments, and Spark averages the
results. Shards and blocks depend only on the row count, and the average is accumulated in fixed point, so the same
data produces the same network on any cluster.

The driver collects only each epoch's final average, never rows. MLlib's multilayer perceptron is not used because it
supports neither ReLU activations nor early stopping on validation AUC with the best epoch restored.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, expr, stddev_pop

from helixrisk.models.early_stopping import (
    StageScores,
    run_early_stopping,
    total_log_loss,
)
from helixrisk.models.training_set import (
    LARGEST_FLOAT,
    TrainingBlock,
    TrainingSet,
    to_training_blocks,
    cached,
    scores_column,
    sigmoid,
    sum_partitions,
    sum_iteratively,
)
from helixrisk.operators.examples import SEED
from helixrisk.sources import filesystem

CURVE_SCHEMA = "epoch int, train_loss double, auc double, accuracy double, log_loss double, is_best boolean"

_FIXED_POINT_SCALE = 1 << 44
# Small enough for a batch's activations to fit in the CPU cache.
_SCORING_BATCH_SIZE = 512
_RANDOM_BUFFER_SIZE = 12_288

Layers = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters. ``dropout`` has one rate per hidden layer."""

    hidden: tuple[int, ...] = (128, 64, 32)
    dropout: tuple[float, ...] = (0.2, 0.2, 0.0)
    max_epochs: int = 100
    patience: int = 10
    batch_size: int = 64
    learning_rate: float = 1e-3
    weight_decay: float = 1e-5
    steps_per_average: int = 256


def _layer_views(flat_params: np.ndarray, sizes: Sequence[int]) -> Layers:
    """Return each layer's weight matrix and bias as views into a flat parameter vector."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(sizes):
        layer_params = flat_params[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((layer_params[:-1], layer_params[-1]))
        offset += layer_params.size
    return layers


@dataclass(frozen=True)
class Network:
    """Layer sizes, input scaling and weights. Inputs are long-tailed counts, so they are ``asinh``-transformed."""

    sizes: Sequence[int]
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Network":
        state = filesystem.read_json(spark, f"{model_dir}/model.json")
        return cls(**{name: np.array(values) for name, values in state.items()})

    def save(self, spark: SparkSession, model_dir: str) -> None:
        state = {
            name: np.asarray(values).tolist() for name, values in vars(self).items()
        }
        filesystem.write_json(spark, f"{model_dir}/model.json", state)

    def scaled(self, features: np.ndarray) -> np.ndarray:
        """Apply ``asinh`` and standardize the features for the input layer."""
        return (
            (np.arcsinh(features, dtype=np.float64) - self.centre) / self.spread
        ).astype(self.weights.dtype)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        return self.outputs(self.scaled(features))

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass on scaled inputs.

        Results are rounded to float32 because the last bit of a matrix product depends on a row's position in its batch.
        """
        *hidden_layers, (output_weights, output_bias) = _layer_views(
            self.weights, self.sizes
        )
        logits = np.empty((len(inputs), 1))
        for start in range(0, len(inputs), _SCORING_BATCH_SIZE):
            activations = inputs[start : start + _SCORING_BATCH_SIZE]
            for weights, bias in hidden_layers:
                activations = activations @ weights
                activations += bias
                np.maximum(activations, 0, out=activations)
            logits[start : start + _SCORING_BATCH_SIZE] = (
                activations @ output_weights + output_bias
            )
        return sigmoid(logits)[:, 0].astype(np.float32).astype(np.float64)

    def with_probability(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        return rows.withColumn(
            output_col,
            scores_column(lambda features: self.probabilities(features)[:, None])[0],
        )


class _RandomBuffer:
    """A bulk-filled buffer of the raw 32-bit words that a generator would use for its next floats."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.source = rng.bit_generator
        state = rng.bit_generator.state
        self.words = np.array([state["uinteger"]] * state["has_uint32"], np.uint32)

    def at_least(self, rate: float, size: int) -> np.ndarray:
        """Return a mask of which of the next ``size`` floats (each word's upper 24 bits) are at least ``rate``."""
        if len(self.words) < size:
            new_words = (
                self.source.random_raw(max(size, _RANDOM_BUFFER_SIZE))
                .astype("<u8", copy=False)
                .view("<u4")
            )
            self.words = np.concatenate([self.words, new_words])
        samples, self.words = self.words[:size], self.words[size:]
        return samples >= ceil(np.float32(rate * (1 << 24))) << 8


def _back_propagate(
    layers: Layers,
    grads: Layers,
    inputs: np.ndarray,
    labels: np.ndarray,
    dropout: Sequence[float],
    rng_buffer: _RandomBuffer,
) -> None:
    """Write the gradient of a mini-batch's mean log loss into ``grads``."""
    activations, masks = [inputs], []
    for (weights, bias), rate in zip(layers[:-1], dropout, strict=True):
        hidden = activations[-1] @ weights
        hidden += bias
        is_active = hidden > 0
        if rate:
            is_active &= rng_buffer.at_least(rate, hidden.size).reshape(hidden.shape)
        mask = is_active.view(np.uint8).astype(np.float32)
        mask *= 1 / (1 - rate)
        hidden *= mask
        masks.append(mask)
        activations.append(hidden)
    error = (
        sigmoid(activations[-1] @ layers[-1][0] + layers[-1][1]) - labels[:, None]
    ) / len(labels)

    for (weights, _), (weight_grad, bias_grad) in zip(
        layers[::-1], grads[::-1], strict=True
    ):
        np.matmul(activations.pop().T, error, out=weight_grad)
        np.add.reduce(error, out=bias_grad)
        if masks:
            error = error @ weights.T
            error *= masks.pop()


def loss_gradient(
    network: Network,
    inputs: np.ndarray,
    labels: np.ndarray,
    dropout: Sequence[float],
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the gradient of a mini-batch's mean log loss, in the same layout as the weights."""
    gradient = np.empty_like(network.weights)
    layers, grads = (
        _layer_views(flat, network.sizes) for flat in (network.weights, gradient)
    )
    _back_propagate(layers, grads, inputs, labels, dropout, _RandomBuffer(rng))
    return gradient


@dataclass(frozen=True)
class _Adam:
    """Adam state: a network with the running mean (``drift``) and root mean square (``scale``) of its gradients."""

    network: Network
    drift: np.ndarray
    scale: np.ndarray
    is_new: bool = False

    @classmethod
    def of(cls, initial: Network, total: np.ndarray | None) -> "_Adam":
        """Build the averaged state from ``total``, the weighted sum over shards, or the initial state if it is None."""
        if total is None:
            return cls(initial, *np.zeros((2, len(initial.weights))), is_new=True)
        weights, grad_mean, grad_rms = np.split(total[1:] / total[0], 3)
        return cls(replace(initial, weights=weights), grad_mean, grad_rms)


def _update_moving_average(
    mean: np.ndarray, value: np.ndarray, alpha: float, scratch: np.ndarray
) -> None:
    """Update the exponential moving average ``mean`` in place with ``value``, using smoothing factor ``alpha``."""
    np.subtract(value, mean, out=scratch)
    scratch *= alpha
    mean += scratch


def _train_shard(
    shard: list[TrainingBlock],
    total: np.ndarray | None,
    initial: Network,
    settings: NetworkSettings,
    epoch: int,
    rows: float,
) -> np.ndarray:
    """Run Adam over a shard's blocks and return its fixed-point contribution to the parameter average.

    The result is ``[1, *weights, *gradient mean, *gradient RMS]``, weighted by the shard's fraction of ``rows``.
    """
    adam = _Adam.of(initial, total)
    local_net = replace(adam.network, weights=adam.network.weights.astype(np.float32))
    weights = local_net.weights
    exp_avg = adam.drift.astype(np.float32)
    exp_avg_sq = adam.scale.astype(np.float32) ** 2
    grad = np.empty_like(weights)
    update = np.empty_like(weights)
    layers = _layer_views(weights, local_net.sizes)
    layer_grads = _layer_views(grad, local_net.sizes)
    step = rows_seen = 0
    for block in shard:
        rng = np.random.default_rng([SEED, epoch, block.key])
        order = rng.permutation(len(block.labels))
        inputs = local_net.scaled(block.features)[order]
        labels = block.labels[order]
        rng_buffer = _RandomBuffer(rng)
        for start in range(0, len(order), settings.batch_size):
            batch = slice(start, start + settings.batch_size)
            step = step + 1
            _back_propagate(
                layers,
                layer_grads,
                inputs[batch],
                labels[batch],
                settings.dropout,
                rng_buffer,
            )
            grad += np.multiply(weights, settings.weight_decay, out=update)
            # Adam bias correction: zero-initialized moments use a larger smoothing factor in early steps.
            _update_moving_average(
                exp_avg, grad, 0.1 / (1 - adam.is_new * 0.9**step), update
            )
            _update_moving_average(
                exp_avg_sq,
                np.square(grad, out=grad),
                0.001 / (1 - adam.is_new * 0.999**step),
                update,
            )
            np.multiply(exp_avg, settings.learning_rate, out=update)
            update /= np.add(np.sqrt(exp_avg_sq, out=grad), 1e-8, out=grad)
            weights -= update
        rows_seen += len(order)
    state = np.concatenate(
        [[1], weights, exp_avg, np.sqrt(exp_avg_sq)], dtype=np.float64
    )
    return np.rint(state * (rows_seen / rows * _FIXED_POINT_SCALE)).astype(np.int64)


def _schedule_sync_rounds(
    data: TrainingSet, blocks: RDD, settings: NetworkSettings, n_tasks: int
) -> list[RDD]:
    """Return one RDD per averaging round of an epoch, with a list of blocks per shard. A task runs several shards."""
    n_rounds = ceil(
        data.n_train
        / blocks.getNumPartitions()
        / (settings.steps_per_average * settings.batch_size)
    )
    round_rdds = (
        blocks.filter(lambda block, i=i: block.place % n_rounds == i)
        for i in range(n_rounds)
    )
    return [rdd.glom().coalesce(n_tasks).filter(len) for rdd in round_rdds]


def _train_epochs(
    data: TrainingSet, rounds: Sequence[RDD], settings: NetworkSettings
) -> Iterator[Network]:
    initial = _initialize_network(data, settings)
    total = None
    train_fn = partial(
        _train_shard,
        initial=initial,
        settings=settings,
        rows=data.n_train / len(rounds),
    )
    for epoch in range(1, settings.max_epochs + 1):
        total = sum_iteratively(rounds, partial(train_fn, epoch=epoch), total)
        yield _Adam.of(initial, total).network


def _initialize_network(data: TrainingSet, settings: NetworkSettings) -> Network:
    input_cols = [
        expr(
            f"asinh(least(greatest(features[{i}], {-LARGEST_FLOAT}), {LARGEST_FLOAT}))"
        )
        for i in range(data.width)
    ]
    moments = data.train.agg(
        array(*map(avg, input_cols)), array(*map(stddev_pop, input_cols))
    ).first()
    mean, std = np.round(moments, 6)
    sizes = [data.width, *settings.hidden, 1]
    weights = np.zeros(
        sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes))
    )
    rng = np.random.default_rng(SEED)
    for matrix, _ in _layer_views(weights, sizes):
        matrix[:] = rng.normal(0, len(matrix) ** -0.5, matrix.shape)
    return Network(sizes, mean, np.where(std > 0, std, 1.0), weights)


def _make_epoch_scorer(networks: Sequence[Network]) -> StageScores:
    def score_epochs(features: np.ndarray) -> Iterator[np.ndarray]:
        inputs = networks[0].scaled(features)
        return (network.outputs(inputs) for network in networks)

    return score_epochs


def _compute_epoch_losses(
    blocks: Iterable[TrainingBlock], networks: Sequence[Network]
) -> np.ndarray:
    """Return each network's total log loss. These scores are not ranked, so float32 is used, as in training."""
    score_epochs = _make_epoch_scorer(
        [
            replace(network, weights=network.weights.astype(np.float32))
            for network in networks
        ]
    )
    losses = np.zeros(len(networks))
    for block in blocks:
        losses += [
            total_log_loss(scores, block.labels)
            for scores in score_epochs(block.features)
        ]
    return losses


def fit_network(
    data: TrainingSet, settings: NetworkSettings, reserved_cores: int = 0
) -> tuple[Network, list[dict]]:
    """Train with early stopping; return the best epoch's network and one record per epoch (:data:`CURVE_SCHEMA`).

    Training passes leave ``reserved_cores`` free for other jobs. This does not affect the learned weights.
    """
    n_tasks = max(
        1, data.rows.sparkSession.sparkContext.defaultParallelism - reserved_cores
    )
    with ExitStack() as stack:
        blocks = stack.enter_context(
            cached(
                to_training_blocks(
                    data.train, settings.steps_per_average * settings.batch_size
                )
            )
        )
        rounds = [
            stack.enter_context(cached(rdd))
            for rdd in _schedule_sync_rounds(data, blocks, settings, n_tasks)
        ]
        epochs = _train_epochs(data, rounds, settings)
        networks, metrics, best_idx = run_early_stopping(
            epochs, _make_epoch_scorer, data.validation, settings.patience
        )
        losses = (
            sum_partitions(
                blocks.coalesce(n_tasks),
                partial(_compute_epoch_losses, networks=networks),
            )
            / data.n_train
        ).tolist()
    curve = [
        {
            "epoch": i + 1,
            "train_loss": losses[i],
            **epoch_metrics,
            "is_best": i == best_idx,
        }
        for i, epoch_metrics in enumerate(metrics)
    ]
    return networks[best_idx], curve
