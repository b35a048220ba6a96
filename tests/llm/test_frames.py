"""Tests for choosing a join strategy from the measured table size."""

import pytest

from edgeloom.llm.frames import materialize_lookup_table
from edgeloom.runtime.lineage import materialize
from tests.compare import has_skew_join


@pytest.mark.usefixtures("without_broadcasts")
def test_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(plain_session):
    occurrences = plain_session.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS line", "xxhash64(id) AS site"
    )
    lines = plain_session.range(60_000).toDF("line")
    assert not has_skew_join(
        occurrences.join(materialize(lines), "line").groupBy("line").max("site")
    )
    assert has_skew_join(
        occurrences.join(materialize_lookup_table(lines), "line")
        .groupBy("line")
        .max("site")
    )
