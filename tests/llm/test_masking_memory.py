"""Masking works on a little text at a time. The texts are made up."""

from types import SimpleNamespace

import pyarrow as pa

from sessionflow.llm.personal_data import mask_personal_data


def test_large_batch_is_masked_in_pieces():
    batch = pa.record_batch({"doc_id": range(9), "text": [f"write to a{i}@example.com " + "x" * 700_000 for i in range(8)] + [None]})
    docs = SimpleNamespace(columns=["doc_id", "text"], schema=None, mapInArrow=lambda run, schema: run)
    pieces = list(mask_personal_data(docs)(iter([batch])))
    assert max(piece.nbytes for piece in pieces) < 2 << 20
    done = pa.Table.from_batches(pieces).to_pydict()
    assert done == {"doc_id": list(range(9)), "text": ["write to <EMAIL> " + "x" * 700_000] * 8 + [None]}
