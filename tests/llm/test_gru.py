import numpy as np
import pytest

from tapledger.llm import gru
from tapledger.llm.gru import END, LayerSizes, Network, Trainer

LAYERS = LayerSizes(classes=3, members=2, hidden=4)


@pytest.fixture
def network():
    num_weights = len(Network.unigram(LAYERS, np.ones(6)).weights)
    return Network(LAYERS, np.random.default_rng(1).normal(0, 0.6, num_weights))


def reference_forward_pass(network, symbols, state=None, prev_symbol=END):
    """Yield each token's log-probability using the standard GRU equations, one step at a time."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    for symbol in symbols:
        state = np.zeros(4) if prev_symbol == END else state
        input_proj = network.from_symbol[:, prev_symbol]
        hidden_proj = state @ network.from_state
        update_gate, reset_gate = 1 / (
            1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2]))
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        features, (class_id, member_id), prev_symbol = (
            np.append(state, 1),
            divmod(symbol, 2),
            symbol,
        )
        yield log_softmax(network.to_class @ features)[class_id] + log_softmax(
            network.to_member[class_id] @ features
        )[member_id]


def test_windowed_scoring_matches_full_document_forward_pass(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORING_LANES", 3)
    monkeypatch.setattr(gru, "_SCORING_WINDOW_TOKENS", 12)
    rng = np.random.default_rng(2)
    docs = [
        [*rng.integers(1, 6, length), END] for length in (0, 3, 200, 7, 0, 41, 4, 11)
    ]
    scores = network.log_likelihoods(
        np.concatenate(docs), np.array([len(doc) for doc in docs])
    )
    assert scores == pytest.approx(
        [sum(reference_forward_pass(network, doc)) for doc in docs]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 6, (8, 3))
    loss_weights = rng.random((7, 3))
    state = rng.uniform(-1, 1, (3, 4))

    def loss(weights):
        lanes = (
            reference_forward_pass(
                Network(LAYERS, weights), lane[1:], lane_state, lane[0]
            )
            for lane, lane_state in zip(symbols.T, state)
        )
        return -np.sum(np.array([list(lane) for lane in lanes]).T * loss_weights)

    gradient, _ = network.gradient(symbols[:-1], symbols[1:], loss_weights, state)
    perturbations = 1e-6 * np.eye(len(gradient))
    numerical_gradient = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_untrained_network_predicts_unigram_distribution():
    counts = np.arange(1.0, 7.0)
    (score,) = Network.unigram(LAYERS, counts).log_likelihoods(
        np.array([5, 2, END]), np.array([3])
    )
    assert score == pytest.approx(
        np.log(counts[[5, 2, END]] / counts.sum()).sum(), rel=1e-5
    )


def test_training_learns_multi_step_dependency():
    first_symbols = np.random.default_rng(4).integers(1, 3, 8000)
    network = Network.unigram(LAYERS, np.ones(6))
    symbols = np.concatenate([[first, 5, 5, first + 2, END] for first in first_symbols])
    Trainer(network, 0.03, window=16, lanes=7).learn(symbols)
    valid_score, invalid_score = network.log_likelihoods(
        np.array([1, 5, 5, 3, END, 1, 5, 5, 4, END]), np.array([5, 5])
    )
    assert valid_score > np.log(0.3) and invalid_score < np.log(0.01)
