"""Repaired airport records, and positions worked out from distances."""

from __future__ import annotations

import os

import numpy as np
import pytest
from aeroplex.functions.positions import distance_error, locate


@pytest.mark.parametrize("seed", range(6))
def test_no_place_is_much_better(seed):
    """Against many places all over Earth, and the best of them improved in ever smaller steps."""
    rng = np.random.default_rng(seed)
    k = int(rng.integers(3, 9))
    lat, lon = rng.uniform(25, 49, k), rng.uniform(-179 if seed % 2 else -125, -67, k)
    miles = rng.uniform(50, 2500, k)
    airports = np.radians(np.column_stack([lat, lon]))
    error = lambda places: distance_error(places, airports, miles)
    places = np.column_stack([np.arcsin(rng.uniform(-1, 1, 40000)), rng.uniform(-np.pi, np.pi, 40000)])
    near = places[np.argsort(error(places))[:50]]
    step = 0.05
    while step > 1e-5:
        tried = np.concatenate([near, *(near + rng.normal(0, step, near.shape) for _ in range(20))])
        near, step = tried[np.argsort(error(tried))[:50]], step * 0.8
    found = error(np.radians([locate(lat, lon, miles)]))[0]
    assert found <= error(near).min() + 1
