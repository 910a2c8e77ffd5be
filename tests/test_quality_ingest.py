"""Quality check statuses, the gate, and bronze parsing of dirty export cells."""

from __future__ import annotations
from pyspark.sql import types as T
from riskloom.plans import portfolio
from riskloom.schema import RAW_NAMED


def test_export_as_text_where_there_is_no_table(spark, tmp_path):
    # Made-up accounts; the header recurs where two exports were joined.
    header = ",".join(RAW_NAMED)
    account = "{},50000,1,2,1,30," + ",".join(["0"] * 6 + ["100.5"] * 6 + ["10"] * 6 + ["0"])
    (tmp_path / "account_upload.csv").write_text("\n".join([header, account.format(7), header, account.format(8)]) + "\n")
    rows = portfolio.bronze_ingest(spark, str(tmp_path)).sort("id").collect()
    assert [(r["id"], r["bill_amt_6"], r["default_payment"]) for r in rows] == [(7, 100.5, 0), (8, 100.5, 0)]
