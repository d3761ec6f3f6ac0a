import datetime

import numpy as np
import pandas as pd
import pytest

from rowsmith.functions import network as nn

# A 2-2-2 network: ReLU then softmax, fixed weights, two rows.
W1 = np.array([[1.0, -1.0], [0.5, 0.5]])
W2 = np.eye(2)
PARAMS = [(W1, np.zeros(2)), (W2, np.zeros(2))]
ACTS = ["relu", "softmax"]
TRAIN_RUNS = (
    "run_id long, experiment string, layer_sizes array<int>, activations array<string>, learning_rate double, l2 double, batch_size int, mode string, max_epochs int, "
    "log_interval int, target_accuracy double, target_on string, decay string, n_dev int, n_train int, shuffle_salt long, resumed_from long, submitted_at timestamp, notes string"
)
X = np.array([[1.0, 0.0], [0.0, 1.0]])
Y = np.array([0, 1])


def test_probabilities_and_loss():
    probs = nn.forward(PARAMS, ACTS, X)[-1][1]
    assert np.allclose(probs, [[0.622459, 0.377541], [0.377541, 0.622459]], atol=1e-6)
    loss = nn.data_loss_sum(probs, Y) / 2 + 0.1 / (2 * 2) * nn.squared_weights(PARAMS)
    assert loss == pytest.approx(0.586577, abs=1e-6)


def loss_at(params):
    probs = nn.forward(params, ACTS, X)[-1][1]
    return nn.data_loss_sum(probs, Y) / 2 + 0.1 / (2 * 2) * nn.squared_weights(params)


def test_gradient_matches_finite_differences():
    sums = nn.gradient_sums(PARAMS, ACTS, X, Y, 2)
    m = 2
    for l, ((w, b), (gw, gb)) in enumerate(zip(PARAMS, sums)):
        grad_w = gw / m + 0.1 / m * w
        for i in range(w.shape[0]):
            for j in range(w.shape[1]):
                bumped = [(pw.copy(), pb.copy()) for pw, pb in PARAMS]
                bumped[l][0][i, j] += 1e-6
                numeric = (loss_at(bumped) - loss_at(PARAMS)) / 1e-6
                assert grad_w[i, j] == pytest.approx(numeric, abs=1e-4)
    assert np.allclose(sums[0][0] / m + 0.05 * W1, [[-0.138770, -0.05], [0.213770, -0.163770]], atol=1e-6)


def test_argmax_takes_lowest_index_on_ties():
    assert nn.predict(np.array([[1.0, 3.0, 3.0]]))[0] == 1


def test_learning_rates_by_decay_rule():
    from rowsmith.functions.descent import learning_rate

    assert learning_rate(1.0, "compound", 10) == pytest.approx(0.956133, abs=1e-6)
    assert learning_rate(1.0, "step", 151) == pytest.approx(0.85)
    assert learning_rate(1.0, "step", 150) == 1.0
    assert learning_rate(0.3, "none", 99) == 0.3
