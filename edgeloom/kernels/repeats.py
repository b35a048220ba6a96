"""Stateless row deduplication within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def first_of_each(
    batches: Iterator[pa.RecordBatch], identity: list[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on the `identity` columns, keeping the first row. Nulls compare equal."""
    key_cols = [str(i) for i in range(len(identity))]
    for batch in batches:
        keys = pa.table(
            [*batch.select(identity).columns, np.arange(len(batch))], [*key_cols, "row"]
        )
        first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_rows["row_min"].to_numpy())
