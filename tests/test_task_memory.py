"""Tests for task memory usage during graph traversal."""

import numpy as np
import pyarrow as pa

from affinity.kernels.reduction import loads_in_task


def test_traversal_deduplicates_vertex_ids_in_memory():
    def generate_clique_batches(num_vertices):
        for dst in range(1, num_vertices):
            vertex_ids = [f"{vertex:0200}" for vertex in range(dst + 1)]
            ones = np.ones(dst, np.int64)
            edges = {"src": vertex_ids[:-1], "dst": vertex_ids[-1:] * dst}
            edges |= dict.fromkeys(("component", "block"), vertex_ids[:1] * dst)
            edges |= dict.fromkeys(
                ("src_weight", "dst_weight", "src_roots", "dst_roots", "shares"), ones
            )
            yield pa.record_batch(edges | {"share": 0 * ones})

    baseline_bytes = pa.total_allocated_bytes()
    edge_loads = []
    for batch in loads_in_task(generate_clique_batches(400)):
        assert pa.total_allocated_bytes() - baseline_bytes < 400 * 399 // 2 * 200
        edge_loads += batch["forward"].to_pylist()
    assert edge_loads == [1.0] * (400 * 399 // 2)
