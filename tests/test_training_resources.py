"""Tests for disk and worker memory usage during training."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from tastegrid.plans import tiles

INTERACTION_MATRIX = np.random.default_rng(5).random((200, 100)) < 0.2


def test_split_by_input_avoids_extra_copy_of_tile():
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_batches():
        for n in range(40):
            yield pa.record_batch(
                {"id": pa.repeat(n, 50_000), "_input": pa.repeat(n % 2, 50_000)}
            )
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    even, odd = tiles._split_by_input(generate_batches(), [["id"], ["id"]])
    assert (
        odd["id"].unique().to_pylist() == list(range(1, 40, 2))
        and even.num_rows == odd.num_rows == 1_000_000
    )
    assert max(allocated_bytes) < 1.2 * (even.nbytes + odd.nbytes)
