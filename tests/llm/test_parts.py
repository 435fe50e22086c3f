"""Batches of long texts are unpacked in parts."""

import tracemalloc

import pyarrow as pa

from geoweave.llm import common, lines


def test_parts_hold_all_rows_and_little_data():
    texts = ["", None, "x" * (3 * common.PART_BYTES), *["word " * 200] * 5000]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    empty = batch.slice(0, 0)
    parts = list(common.in_parts(iter([empty, batch, batch.slice(0, 1)])))
    assert [i for p in parts for i in p.column("id").to_pylist()] == [*range(len(texts)), 0]
    assert [t for p in parts for t in p.column("text").to_pylist()] == [*texts, ""]
    assert sorted(p.nbytes for p in parts)[-2] <= 2 * common.PART_BYTES


def test_passages_are_found_without_unpacking_a_whole_batch():
    texts = [b" ".join(b"%d" % (k * 7 + j) for j in range(3000)) for k in range(3000)]
    size = sum(map(len, texts))
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array([0] * 3000), pa.array(texts)], ["id", "mark", "text"])
    del texts
    tracemalloc.start()
    found = sum(len(b) for b in lines._find(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 0
    assert most < size
