"""Hashes of ranges must not depend on where the ranges stand or how long the input is."""

import numpy as np

from dugout.llm import scan


def test_long_inputs_are_hashed_alike():
    rng = np.random.default_rng(8)
    data = rng.integers(0, 256, 3 * scan.SLICE_BYTES + 77).astype(np.uint8)
    end = np.sort(rng.integers(1, len(data), 500))
    start = np.maximum.accumulate(np.maximum(0, end - rng.integers(0, 5000, 500)))
    start = np.minimum(start, end)
    start, end = np.append(start, end[-1]), np.append(end, len(data))
    found = scan.range_hashes(data, start, end)
    assert (found == scan.range_hashes(scan.byte_values(data), start, end)).all()
    for i in range(0, 500, 50):
        own = data[start[i] : end[i]]
        assert found[i] == scan.range_hashes(own, np.array([0]), np.array([len(own)]))[0]
    whole = scan.range_hashes(data, np.array([0]), np.array([len(data)]))
    assert whole[0] != scan.range_hashes(data[:-1], np.array([0]), np.array([len(data) - 1]))[0]
