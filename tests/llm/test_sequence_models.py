from dataclasses import astuple
from itertools import product

import numpy as np
import pytest

from ledgermill.llm import bilstm, crf


def compute_path_scores(emissions, transitions):
    """Return the score of every possible label path for one sequence."""
    paths = product(range(len(transitions)), repeat=len(emissions))
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


def reference_crf_loss(emissions, transitions, labels):
    batch_scores = [
        compute_path_scores(emissions[..., seq_idx], transitions)
        for seq_idx in range(labels.shape[1])
    ]
    return sum(
        np.logaddexp.reduce(list(scores.values())) - scores[tuple(path)]
        for scores, path in zip(batch_scores, labels.T)
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    for seq_idx, path in enumerate(crf.viterbi(emissions, transitions).T):
        scores = compute_path_scores(emissions[..., seq_idx], transitions)
        assert tuple(path) == max(scores, key=scores.get)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [
        param.astype(float) for param in astuple(bilstm.init_network(3, rng, 4, 3))
    ]
    network = bilstm.BiLstmNetwork(*parameters)
    char_ids = rng.integers(4, size=(5, 2))
    labels = rng.integers(3, size=(5, 2))

    for param, gradient in zip(parameters, network.gradients(char_ids, labels)):
        perturbation = rng.normal(size=param.shape) * 1e-7
        base_loss = reference_crf_loss(network.emit(char_ids), parameters[3], labels)
        param += perturbation
        loss_delta = (
            reference_crf_loss(network.emit(char_ids), parameters[3], labels)
            - base_loss
        )
        param -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
