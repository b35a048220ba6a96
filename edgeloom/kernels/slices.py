"""Bound task memory usage by processing rows in slices."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def iter_slices(
    batches: Iterator[pa.RecordBatch], slice_rows: int, group_col: str | None = None
) -> Iterator[pa.Table]:
    """Combine batches into tables of about `slice_rows` rows, without splitting a run of equal `group_col` values."""
    buffer, num_rows = [], 0
    for batch in filter(len, batches):
        if num_rows >= slice_rows:
            split_idx = (
                pc.index(
                    pc.equal(batch[group_col], buffer[-1][group_col][-1]), False
                ).as_py()
                if group_col
                else 0
            )
            if split_idx >= 0:
                yield pa.Table.from_batches([*buffer, batch.slice(0, split_idx)])
                buffer = []
                num_rows = 0
                batch = batch.slice(split_idx)
        buffer.append(batch)
        num_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
