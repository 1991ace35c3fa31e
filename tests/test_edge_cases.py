"""Cases at the edges: cut file heads, small days, units of money, tables
stored as folders, suffixes in mixed case."""

from __future__ import annotations

import os

import numpy as np
from tillcast.plans import sales
from tillcast.sources.formats import detect_csv_layout
from tillcast.sources.readers import read_exports


def test_head_cut_inside_a_character(spark):
    head = "DOC_ID;Café".encode()[:-1]
    row = detect_csv_layout(spark.createDataFrame([(1, "/x/a.csv", head)], "file_id long, path string, head binary")).first()
    assert (row.delimiter, row.n_fields, row.layout) == (";", 2, "header")


def test_approximate_invoice_counts_are_close_on_every_day(spark, sf001):
    exact = {(r.company, r.business_date): r.transactions for r in sales.daily_sales(spark, sf001).collect()}
    close = {(r.company, r.business_date): r.transactions for r in sales.approx_daily_invoices(spark, sf001).collect()}
    assert exact.keys() == close.keys()
    assert all(abs(close[k] - n) <= 0.05 * n for k, n in exact.items())


def test_suffix_in_mixed_case(spark, tmp_path):
    (tmp_path / "ventas.Csv").write_text("DOC_ID;D_VALOR\n1;2.50\n")
    assert [(r.doc_id, r.d_valor) for r in read_exports(spark, str(tmp_path)).collect()] == [("1", "2.50")]
