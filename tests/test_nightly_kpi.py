"""Tables kept in hash parts, and the KPI table kept up from changes."""

from __future__ import annotations

import datetime as dt

import pytest
from inspectra.plans.nightly_kpi import quality_kpi_nightly, rows_that_change
from inspectra.sources.feeds import Sources
from inspectra.sources.store import TableStore, work_folder

DAY = dt.timedelta(days=1)


def test_nights_read_and_write_only_what_changes(spark, small):
    src, first = Sources(spark, small), dt.date(2026, 6, 1)
    store = TableStore(spark, work_folder(spark, "t-kpi"))
    quality_kpi_nightly(store, src, first, first + 2 * DAY)
    lots = [store.committed()[f"kpi_lots@{first + k * DAY}"].split("\n") for k in range(3)]
    assert lots[2][:2] == lots[1] and lots[1][:1] == lots[0]  # earlier files stay as they are
    assert 0 < store.load(lots[2][2]).count() < store.load(lots[0][0]).count() / 10
    changing = rows_that_change(store, src, first + DAY, first + 2 * DAY)
    assert 0 < changing["sap_qamr"].count() < src["sap_qamr"].count() / 10
