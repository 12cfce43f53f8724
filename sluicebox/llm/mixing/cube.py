"""Balanced sampling with the cube method (Deville and Tillé, 2004) for one block of one source.

Each unit has an inclusion probability. Each step of the *flight phase* moves the probabilities randomly
along a direction that preserves the expected token and document counts, until one of them reaches 0
or 1. Each unit's probability is unchanged in expectation. The *landing phase* enumerates all roundings
of the last few undecided units and selects the best balanced one.
"""

from __future__ import annotations

import numpy as np

# The flight phase could continue until two units are undecided, but those tend to be one very large and one very small.
LANDING_UNITS = 10
# Landing cost of being off by one document, as a fraction of the average document's token count.
_DOCUMENT_COST = 0.5
_TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, left: int, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase until at most `left` units are undecided.

    `balancing_vars` holds each unit's token and document counts. For any three units, the cross product
    of these counts is a direction that preserves both totals, so all disjoint triples are updated at once.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(is_undecided(probs))) > max(left, 2):
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - left)
        ].reshape(-1, 3)
        token_counts = balancing_vars[triples, 0]
        doc_counts = balancing_vars[triples, 1]
        directions = np.cross(token_counts, doc_counts)
        # For equal-sized documents, any direction that preserves the document count also preserves the token count.
        is_collinear = ~directions.any(axis=1)
        directions[is_collinear] = np.cross(doc_counts[is_collinear], [0, 0, 1])
        probs[triples] = _take_random_step(probs[triples], directions, rng)
    return probs


def finalize_sample(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Finish the flight phase and run the landing phase, so that every probability becomes 0 or 1.

    Units must be sorted by descending token count. Each step balances the largest undecided unit against
    all others, so that few large units remain for the landing phase.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(is_undecided(probs))) > LANDING_UNITS:
        null_space = np.eye(len(undecided)) - balancing_vars[
            undecided
        ] @ np.linalg.pinv(balancing_vars[undecided])
        movable = np.flatnonzero(null_space.diagonal() > _TOLERANCE)
        probs[undecided] = _take_random_step(
            probs[None, undecided], null_space[movable[:1]], rng
        )[0]
    if len(undecided):
        probs[undecided] = _run_landing_phase(
            probs[undecided], balancing_vars[undecided]
        )
    return probs


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row along or against its direction to the boundary of [0, 1], preserving its expected value."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.abs(updated - np.rint(updated)) < _TOLERANCE, np.rint(updated), updated
    )


def _run_landing_phase(probs: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Return the 0/1 rounding that minimizes the deviation from the expected totals."""
    roundings = np.arange(1 << len(probs))[:, None] >> np.arange(len(probs)) & 1
    total_tokens, total_docs = balancing_vars.sum(axis=0)
    costs = np.abs((roundings - probs) @ balancing_vars) @ [
        1,
        _DOCUMENT_COST * max(total_tokens / total_docs, 1),
    ]
    return roundings[costs.round(6).argmin()]
