"""Tests for worker memory usage when parsing a batch of model responses. All requests and responses are synthetic."""

import json
import tracemalloc

import pyarrow as pa

from strataloom.functions import trees


def test_parse_batch_keeps_peak_python_memory_below_input_size():
    branches = {f"kind {i}": [f"term {i}"] for i in range(50)}
    responses = pa.array(
        [*(json.dumps({f"root {i}": branches}) for i in range(3_000)), None]
    )
    trees._parse_batch(responses[:0])
    tracemalloc.start()
    try:
        parsed = trees._parse_batch(responses)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    roots = [tree["categories"][0]["path"].as_py() for tree in parsed[:-1]]
    assert (
        roots == [f"/root {i}" for i in range(3_000)]
        and parsed[-1]["problem"].as_py() == "no_reply"
    )
    assert peak_bytes < responses.nbytes
