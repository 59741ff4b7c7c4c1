"""Batches are handed on in slices without losing rows."""

import pyarrow as pa

from clickpath.llm.workers import in_slices


def test_slices_hold_every_row_in_order():
    batches = [pa.RecordBatch.from_pydict({"n": pa.array(list(range(a, b)), pa.int64())}) for a, b in ((0, 7), (7, 7), (7, 8), (8, 14))]
    slices = list(in_slices(iter(batches), 3))
    assert [len(s) for s in slices] == [3, 3, 1, 1, 3, 3]
    assert [n for s in slices for n in s["n"].to_pylist()] == list(range(14))


def test_no_batches_give_no_slices():
    assert list(in_slices(iter([]))) == []
