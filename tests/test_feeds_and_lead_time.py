"""Loading headed CSV feeds, and lead times of notifications, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from inspectra.plans.analyses import notification_lead_time
from inspectra.sources.feeds import SchemaMismatch, load_feed


def test_csv_columns_in_any_order(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("glchangetime,code,kurztext,codegruppe\n20260101120000.000000000,D01,Scratch,VIS\n")
    (row,) = load_feed(spark, str(path), "sap_qpct").collect()
    assert (row.codegruppe, row.code, row.kurztext) == ("VIS", "D01", "Scratch")


def test_csv_without_a_column_or_with_a_bad_number_fails(spark, tmp_path):
    short, bad = tmp_path / "short.csv", tmp_path / "bad.csv"
    short.write_text("code,kurztext,codegruppe\nD01,Scratch,VIS\n")
    with pytest.raises(SchemaMismatch):
        load_feed(spark, str(short), "sap_qpct")
    bad.write_text("qmnum,fenum,fecod,fegrp,anzfehler,glchangetime\n1,1,D01,VIS,12x,20260101\n")
    with pytest.raises(Exception, match="MALFORMED|12x"):
        load_feed(spark, str(bad), "sap_qmfe").collect()


def test_lead_time_counts_a_notification_once_per_group(spark):
    day = lambda d: dt.date(2026, 1, d)
    lots = spark.createDataFrame([("L1", day(1)), ("L2", day(10))], "inspection_lot_number string, lot_creation_date date")
    defects = [("L1", "N1", "VIS", day(5)), ("L1", "N1", "VIS", day(5)), ("L1", "N1", None, day(5)), ("L2", "N2", "VIS", day(8)),
               ("L2", "N3", "VIS", None), ("L2", "N4", "DIM", None), ("L9", "N5", "VIS", day(9))]
    columns = "inspection_lot_number string, notification_number string, code_group string, notification_date date"
    got = {r.code_group: tuple(r)[1:] for r in notification_lead_time(spark.createDataFrame(defects, columns), lots).collect()}
    assert got == {"VIS": (3, 2, 1.0, -2, 4), None: (1, 1, 4.0, 4, 4), "DIM": (1, 0, None, None, None)}
