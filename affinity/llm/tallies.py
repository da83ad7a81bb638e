"""Exchange counts of 64-bit keys between the slices of one host, using a compact encoding.

Each slice sends its sorted keys and local counts, one request row per key range. The task for a range sums the counts
from all slices and responds to each row with counts only, in request order. Keys are delta-encoded and each byte plane
is compressed separately, so a key whose low bits are zero costs only the delta of its high bits from the previous key.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from affinity.llm import arrays

REQUESTS_SCHEMA = "host string, slice long, key_range long, keys binary, counts binary"
RESPONSES_SCHEMA = "host string, slice long, key_range long, counts binary"


def build_requests(
    sender: pa.Table, keys: np.ndarray, counts: np.ndarray, num_ranges: int
) -> pa.Table:
    """Build ``REQUESTS_SCHEMA`` rows for unsigned keys sorted in ascending order.

    The ``host`` and ``slice`` values come from the first row of ``sender``.
    """
    range_ids, sizes = np.unique(
        (keys >> np.uint64(32)).astype(np.int64) * num_ranges >> 32, return_counts=True
    )
    parts = [slice(*bounds) for bounds in pairwise(arrays.lengths_to_bounds(sizes))]
    sender_cols = {
        name: sender[name].take(np.zeros(len(range_ids), int))
        for name in ("host", "slice")
    }
    deltas = _pack([np.diff(keys[part], prepend=np.uint64(0)) for part in parts])
    return pa.table(
        sender_cols
        | {
            "key_range": range_ids,
            "keys": deltas,
            "counts": _pack([counts[p] for p in parts]),
        }
    )


def answer(questions: pa.Table) -> pa.Table:
    """Build ``RESPONSES_SCHEMA`` rows for all requests in one range, summing the other senders' counts for each key."""
    counts = _unpack(questions["counts"])
    _, key_ids = arrays.dictionary_encode(
        np.concatenate([np.cumsum(deltas) for deltas in _unpack(questions["keys"])])
    )
    own_counts = np.concatenate(counts).astype(np.int64)
    other_counts = np.split(
        np.bincount(key_ids, own_counts)[key_ids] - own_counts,
        np.cumsum(list(map(len, counts)))[:-1],
    )
    return questions.select(["host", "slice", "key_range"]).append_column(
        "counts", _pack(other_counts)
    )


def counts_from_other_slices(responses: pa.Table) -> np.ndarray:
    """Decode the counts from all responses to one slice, in the order of the requested keys."""
    return np.concatenate(
        [np.zeros(0, np.uint64), *_unpack(responses.sort_by("key_range")["counts"])]
    ).astype(np.int64)


def _pack(rows: list[np.ndarray]) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for values in rows:
        frame = compressor.compressobj(size=8 * len(values))
        planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
        blocks = [
            frame.compress(plane.tobytes())
            + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        packed.append(b"".join(blocks) + frame.flush())
    return pa.array(packed, pa.binary())


def _unpack(rows: pa.ChunkedArray) -> list[np.ndarray]:
    decompressed = map(zstandard.ZstdDecompressor().decompress, rows.to_pylist())
    return [
        np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
        for planes in decompressed
    ]
