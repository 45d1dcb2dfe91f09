"""Test the per-epoch training loss."""

import numpy as np
import pytest

from helixrisk.models import network
from helixrisk.models.early_stopping import total_log_loss
from helixrisk.models.training_set import TrainingBlock


def test_train_losses_use_float32_and_match_saved_network(monkeypatch):
    rng = np.random.default_rng(1)
    block = TrainingBlock(
        0,
        0,
        rng.normal(size=(2_000, 3)).astype(np.float32),
        rng.integers(2, size=2_000),
    )
    epoch_models = [
        network.Network([3, 4, 2, 1], np.zeros(3), np.ones(3), rng.normal(size=29))
        for _ in range(3)
    ]
    expected = [
        total_log_loss(model.probabilities(block.features), block.labels)
        for model in epoch_models
    ]
    original_outputs = network.Network.outputs
    seen_dtypes = set()

    def spy_outputs(self: network.Network, inputs: np.ndarray) -> np.ndarray:
        seen_dtypes.add(np.result_type(self.weights, inputs).name)
        return original_outputs(self, inputs)

    monkeypatch.setattr(network.Network, "outputs", spy_outputs)
    assert network._compute_epoch_losses([block], epoch_models) == pytest.approx(
        expected, rel=1e-6
    )
    assert seen_dtypes == {"float32"}
