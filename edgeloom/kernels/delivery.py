"""Write row batches to a sink and execute statements through a client."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, nullcontext

import numpy as np
import pyarrow as pa


def deliver(
    batch: pa.Table,
    sink: Callable[[pa.RecordBatch, str], bool],
    columns: list[str],
    order: str,
) -> pa.Table:
    """Write the batch to the sink, bisecting and retrying rejected ranges down to single rows.

    Returns the batch with a per-row `delivered` flag and `batch_taken`, true if the first attempt succeeded.
    """
    batch = batch.sort_by(order)
    payload = pa.concat_batches(batch.select(columns).to_batches())
    base_offset = batch[order][0].as_py()
    delivered = np.zeros(len(batch), bool)
    pending, attempts = [(0, len(batch))], 0
    while pending:
        start, stop = pending.pop()
        attempts += 1
        if sink(
            payload.slice(start, stop - start),
            f"{base_offset + start}-{base_offset + stop}",
        ):
            delivered[start:stop] = True
        elif stop - start > 1:
            middle = (start + stop) // 2
            pending += [(middle, stop), (start, middle)]
    batch_accepted = np.full(len(batch), attempts == 1 and delivered.all())
    return batch.append_column("delivered", pa.array(delivered)).append_column(
        "batch_taken", pa.array(batch_accepted)
    )


def without_connection(
    execute: Callable[[str], bool], attempt: int
) -> AbstractContextManager:
    """Wrap `execute` in a no-op context manager, for clients that need no connection."""
    return nullcontext(execute)


def execute_statements(
    batches: Iterator[pa.RecordBatch],
    connect: Callable[[int], AbstractContextManager],
    attempt: int,
) -> Iterator[pa.RecordBatch]:
    """Execute each `stmt_text` and record success in `taken`. The client connects lazily, once per task."""
    with ExitStack() as stack:
        execute = None
        for batch in filter(len, batches):
            execute = execute or stack.enter_context(connect(attempt))
            accepted = [
                bool(execute(statement.as_py())) for statement in batch["stmt_text"]
            ]
            yield batch.append_column("taken", pa.array(accepted))
