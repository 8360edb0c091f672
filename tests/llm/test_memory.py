"""What a Python worker keeps between stages."""

from __future__ import annotations

import os

import numpy as np

from hardwood.llm.words import release_batches


def resident_mb() -> float:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_freed_arrays_go_back_to_the_system():
    arrays = [np.ones(8000) for _ in range(2000)]
    last, full = arrays[-1], resident_mb()
    del arrays
    release_batches()
    assert full - resident_mb() > 100
    assert last.sum() == 8000
