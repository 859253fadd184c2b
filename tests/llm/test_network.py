"""The recurrent network against a plain pass over one text at a time."""

import numpy as np
import pytest

from strata.llm import recurrent


@pytest.fixture
def network(monkeypatch):
    monkeypatch.setattr(recurrent, "LANES", 3)
    monkeypatch.setattr(recurrent, "WINDOW", 4)
    none = np.zeros(0, np.int64)
    return recurrent.Network(recurrent.Lexicon([], none, none, none, np.arange(9, 0, -1.0), none, np.array([0, 1, 4, 9]), 0, 0, 0))


def plain_scores(weights, bounds, text):
    """Natural log probability of each symbol of a text, step by step in double precision."""
    w, size = {name: value.astype(float) for name, value in weights.items()}, recurrent.HIDDEN
    sigmoid, share = lambda x: 1 / (1 + np.exp(-x)), lambda x: np.exp(x) / np.exp(x).sum()
    state, last, scores = np.zeros(size), 0, []
    for symbol in text:
        gates, hidden = w["embedding"][last] @ w["input"] + w["gate"], state @ w["state"]
        keep, reset = sigmoid(gates[:size] + hidden[:size]), sigmoid(gates[size:2 * size] + hidden[size:2 * size])
        state = keep * state + (1 - keep) * np.tanh(gates[2 * size:] + reset * hidden[2 * size:])
        kind = np.searchsorted(bounds, symbol, side="right") - 1
        own = slice(bounds[kind], bounds[kind + 1])
        within = share(w["symbols"][own] @ state + w["symbol_bias"][own])
        scores.append(np.log(share(w["kinds"] @ state + w["kind_bias"])[kind] * within[symbol - bounds[kind]]))
        last = symbol
    return np.array(scores)


def made_blocks(sizes):
    """Texts of random symbols, each with an end, in blocks."""
    rng = np.random.default_rng(1)
    return [[np.r_[rng.integers(1, 9, size), 0] for size in block] for block in sizes]


def as_symbols(blocks):
    return [(np.concatenate(block) if block else np.zeros(0, np.int64), np.array([len(text) for text in block], np.int64)) for block in blocks]


@pytest.mark.parametrize("sizes", [[[0]], [[90, 2, 0, 5, 1], [7, 0, 3], [], [30, 4, 4, 4]], [[3] * 40, [200]], []])
def test_scores_equal_a_plain_pass(network, sizes):
    blocks = made_blocks(sizes)
    texts = [text for block in blocks for text in block]
    found = [[] for _ in texts]
    for numbers, values in network.score(as_symbols(blocks)):
        for number, value in zip(numbers, values):
            found[number].append(value * np.log(10))
    for text, values in zip(texts, found):
        np.testing.assert_allclose(values, plain_scores(network.weights, network.bounds, text), rtol=1e-4, atol=1e-5)


def test_a_step_follows_the_slope_of_the_loss(network):
    blocks, rate = made_blocks([[3, 1, 0, 1, 2]]), 0.1  # the lanes hold four symbols at most, a single window
    loss = lambda weights: -np.mean(np.concatenate([plain_scores(weights, network.bounds, text) for text in blocks[0]]))
    before = {name: value.astype(float) for name, value in network.weights.items()}
    assert network.learn(as_symbols(blocks), rate) == 12
    rng = np.random.default_rng(2)
    for name, value in before.items():
        step = (value - network.weights[name]) / rate
        for place in rng.choice(value.size, min(6, value.size), replace=False):
            moved = {sign: value.copy() for sign in (-1, 1)}
            for sign, changed in moved.items():
                changed.flat[place] += sign * 1e-5
            slope = (loss({**before, name: moved[1]}) - loss({**before, name: moved[-1]})) / 2e-5
            assert step.flat[place] == pytest.approx(slope / np.sqrt(1e-4 + slope ** 2), abs=2e-3), name
