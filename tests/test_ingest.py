"""Loading jobs: clean-line ETL, landing-folder ingest and layout detection."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, spark_rows
from tillcast.plans import ingest
from tillcast.session import scratch_path
from tillcast.sources.tables import load


@pytest.mark.parametrize("name", sorted(ingest.REFERENCE_SQL))
def test_ingest_job_matches_reference(spark, sf001, name):
    df = getattr(ingest, name)(spark, sf001)
    assert_same(df, duck(sf001), ingest.REFERENCE_SQL[name])


def test_etl_on_odd_rows(spark, odd_dir):
    assert_same(ingest.etl_clean_lines(spark, odd_dir), duck(odd_dir), ingest.ETL_CLEAN_LINES_SQL)


def test_etl_fails_when_nothing_is_kept(spark, sf0001):
    raw = load(spark, sf0001, "invoice_lines").withColumn("d_valor", F.lit("0"))
    with pytest.raises(ingest.NoCleanLines):
        ingest.write_clean_lines(raw, scratch_path(spark, "etl-empty"))


def test_ingest_restart_writes_no_line_twice(spark, sf0001):
    listing = load(spark, sf0001, "landed_files")
    raw = load(spark, sf0001, "invoice_lines")
    store = scratch_path(spark, "landing-test")
    first_ids = [r.file_id for r in listing.orderBy("file_id").limit(10).collect()]
    ingest.ingest(spark, listing.filter(F.col("file_id").isin(first_ids)), raw, store)
    audit = spark_rows(ingest.ingest(spark, listing, raw, store))
    again = ingest.ingest(spark, listing, raw, store)
    assert spark_rows(again) == audit
    lines = ingest.read_clean_lines(spark, store)
    assert lines.count() == again.agg(F.sum("rows_valid")).first()[0]
    layouts = {r.file_id: (r.delimiter, r.n_fields, r.layout) for r in again.where("format != 'xlsx'").collect()}
    detected = {r.file_id: (r.delimiter, r.n_fields, r.layout) for r in ingest.detect_csv_layout(spark, sf0001).collect()}
    assert layouts == {file: detected[file] for file in layouts}
    assert again.where("format = 'xlsx' AND layout IS NOT NULL").count() == 0


def _layout_by_hand(head: bytes):
    if head[:2] == b"\x1f\x8b":
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        out = b""
        for i in range(0, len(head), 64):
            try:
                out += d.decompress(head[i:i + 64])
            except zlib.error:
                break
        head = out
    line = head.decode("utf-8", "replace").split("\n", 1)[0]
    counts = {d: line.count(d) for d in (";", ",", "\t")}
    best = max(counts.values())
    winners = [d for d, c in counts.items() if c == best]
    delim = winners[0] if len(winners) == 1 else ";"
    fields = line.split(delim)
    markers = {"DOC_ID", "DOC_FECHA", "FECHA_NEGOCIO", "D_VALOR", "D_ITEM"}
    if any(f.strip(" ").upper() in markers for f in fields):
        layout = "header"
    elif len(fields) == 32:
        layout = "erp"
    else:
        layout = "unknown"
    return delim, len(fields), layout


def test_detect_csv_layout_matches_hand_parsing(spark, sf001):
    got = {r.file_id: (r.delimiter, r.n_fields, r.layout)
           for r in ingest.detect_csv_layout(spark, sf001).collect()}
    listing = load(spark, sf001, "landed_files").collect()
    want = {r.file_id: _layout_by_hand(bytes(r.head)) for r in listing
            if not r.path.lower().endswith((".xlsx", ".xls"))}
    assert got == want
    assert {"header", "erp", "unknown"} <= {v[2] for v in got.values()}
