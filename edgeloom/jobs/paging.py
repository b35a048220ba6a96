"""Paginated loading of an ordered source, with checkpointed offsets so that long loads can resume."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from edgeloom.errors import OffsetError
from edgeloom.operators.numbering import number_rows
from edgeloom.runtime.files import Journal, join_path
from edgeloom.runtime.settings import at_least
from edgeloom.sinks.error_folder import RecordCounts

# Columns that paging adds to every record: its source offset and page number, both zero-based.
OFFSET = "source_offset"
PAGE = "page_no"


@dataclass
class PagingConfig:
    """Pagination settings for a source that does not change between runs.

    Records are numbered by the unique key `order_by` and split into `count` pages. Each step loads
    the next chunk of every page at once, then checkpoints the page offsets under the `offsets`
    directory. A full load takes `steps` steps. If set, `stop_after` limits the steps per run.
    """

    order_by: Sequence[str]
    offsets: str
    count: int = 10
    steps: int = 1
    stop_after: int | None = None

    def __post_init__(self) -> None:
        at_least("the number of fields that order the pages", len(self.order_by), 1)
        at_least("the number of pages", self.count, 1)
        at_least("the number of steps", self.steps, 1)
        if self.stop_after is not None:
            at_least("stop_after", self.stop_after, 1)


def plan_pages(num_records: int, num_pages: int) -> list[range]:
    """Return each page's offset range. The first `num_records % num_pages` pages get one extra record."""
    if num_records <= 0:
        raise OffsetError("the paged source is empty")
    page_size, remainder = divmod(num_records, num_pages)
    starts = [
        page_no * page_size + min(page_no, remainder)
        for page_no in range(num_pages + 1)
    ]
    return [range(start, stop) for start, stop in itertools.pairwise(starts)]


def get_page_number(num_records: int, num_pages: int) -> Column:
    """Return the page number that `plan_pages` assigns to a record's offset."""
    page_size, remainder = divmod(num_records, num_pages)
    return expr(
        f"greatest({OFFSET} DIV {page_size + 1}, ({OFFSET} - {remainder}) DIV {max(page_size, 1)})"
    ).cast("int")


def get_remaining_pages(
    pages: Sequence[range], saved_offsets: Mapping[str, int] | None
) -> list[range]:
    """Return each page's unread range, or the full pages unless `saved_offsets` covers exactly these page numbers."""
    if not saved_offsets or set(saved_offsets) != {
        str(page_no) for page_no in range(len(pages))
    }:
        return list(pages)
    for page_no, page in enumerate(pages):
        if not page.start <= saved_offsets[str(page_no)] <= page.stop:
            raise OffsetError(
                f"the saved offset {saved_offsets[str(page_no)]} lies outside page {page_no}, {page}"
            )
    return [
        range(saved_offsets[str(page_no)], page.stop)
        for page_no, page in enumerate(pages)
    ]


def load_in_pages(
    records: DataFrame,
    paging: PagingConfig,
    label: str,
    load: Callable[[DataFrame, str], RecordCounts],
) -> RecordCounts:
    """Call `load` for each remaining step, passing its records and a step name that is stable across retries.

    Offsets are committed after the step's rows, so a crash in between replays the step without data loss.
    """
    journal = Journal(records.sparkSession, join_path(paging.offsets, label))
    _, saved_offsets = journal.latest()
    if saved_offsets and not any(
        get_remaining_pages(plan_pages(records.count(), paging.count), saved_offsets)
    ):
        return RecordCounts()
    numbered, num_records = number_rows(records, paging.order_by, OFFSET)
    pages = plan_pages(num_records, paging.count)
    numbered = numbered.withColumn(PAGE, get_page_number(num_records, paging.count))
    step_size = math.ceil(len(pages[0]) / paging.steps)
    counts = RecordCounts()
    for _ in range(paging.stop_after or paging.steps):
        version, saved_offsets = journal.latest()
        remaining_pages = get_remaining_pages(pages, saved_offsets)
        if not any(remaining_pages):
            break
        starts = [page.start for page in remaining_pages]
        stops = [min(page.stop, page.start + step_size) for page in remaining_pages]
        in_step = (col(OFFSET) >= lit(starts)[col(PAGE)]) & (
            col(OFFSET) < lit(stops)[col(PAGE)]
        )
        step_id = hashlib.sha256(
            repr((paging.offsets, version, starts, stops)).encode()
        ).hexdigest()[:16]
        counts += load(numbered.filter(in_step), f"step-{step_id}")
        journal.append(
            version, {str(page_no): stop for page_no, stop in enumerate(stops)}
        )
    return counts
