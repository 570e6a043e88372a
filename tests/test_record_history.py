"""The history of arrival records, and states recovered for those without a known one."""

from __future__ import annotations

import pytest

from arrivals_mart import schemas
from arrivals_mart.operators import history
from arrivals_mart.plans import recovered_states
from tests.test_deliveries import FIRST, SECOND, files, records


@pytest.mark.parametrize("order", [[FIRST, SECOND], [SECOND, FIRST], [FIRST[2:] + SECOND[:1], FIRST[:2], SECOND[1:]]])
def test_any_order_of_deliveries_gives_the_same_history(spark, tmp_out, order):
    path = f"{tmp_out}/history"
    for delivery in order:
        history.add_to_history(spark, records(spark, delivery), path, block_size=1000)
    table = history.read_history(spark, path)
    found = {(r.cicid, r.version): (r.source_file, r.valid_to, r.is_current) for r in table.collect()}
    assert found == {
        (1, 1): ("jan", "20160406", False), (1, 2): ("jan_r1", None, True),
        (2, 1): ("jan", None, True),
        (3, 1): ("feb", "20160406", False), (3, 2): ("feb_r1", None, True),
        (1001, 1): ("feb", None, True), (1002, 1): ("mar", None, True),
    }
    before = files(path.removeprefix("file:"))
    history.add_to_history(spark, records(spark, order[0]), path, block_size=1000)
    assert files(path.removeprefix("file:")) == before


def test_recovered_states(spark):
    states = spark.createDataFrame([("Florida", "FL", 1, 1, 2, 0), ("Texas", "TX", 1, 1, 2, 0)], schemas.STATES)
    names = ("cicid", "i94addr", "fltno", "depdate", "i94mode")
    # Made-up arrivals: three flights, one record by land.
    rows = [
        (1, "FL", "7", 20500.0, 1.0), (2, " tx", "7", 20500.0, 1.0), (3, None, "7", 20500.0, 1.0),
        (4, "TX", "8", 20500.0, 1.0), (5, "TX", "8", 20500.0, 1.0), (6, "FL", "8", 20500.0, 1.0),
        (7, "  ", "8", 20500.0, 1.0), (8, "GU", "8", 20500.0, 1.0), (9, None, "8", 20501.0, 1.0),
        (10, None, "9", float("nan"), 1.0), (11, "FL", "9", float("nan"), 1.0), (12, None, "8", 20500.0, 3.0),
    ]
    same = {"i94port": "MIA", "airline": "AA", "arrdate": 20490.0}
    full = [[{**same, **dict(zip(names, row, strict=True))}.get(n) for n in schemas.RAW_ARRIVALS.names] for row in rows]
    found = recovered_states.recover_destination_states(spark.createDataFrame(full, schemas.RAW_ARRIVALS), states)
    assert sorted(map(tuple, found.collect())) == [
        (2, " tx", "TX", "spelling", 0), (3, None, "FL", "companions", 2), (7, "  ", "TX", "companions", 3),
        (8, "GU", None, None, 0), (9, None, None, None, 0), (10, None, None, None, 0),
    ]
