"""Export readers on small files written by the tests (made-up rows)."""

from __future__ import annotations

import csv
import gzip
import io
import os
import re
import zipfile
from xml.sax.saxutils import escape

import pytest

from tests.compare import spark_rows
from tillcast.plans.ingest import NoCleanLines, load_exports, load_history
from tillcast.sources import readers, workbooks
from tillcast.sources.erp import ERP_COLUMNS
from tillcast.sources.workbooks import sheet_rows


def _row(doc_id: str, item: str, amount: str) -> list[str]:
    values = {c: f"{c}-{doc_id}" for c in ERP_COLUMNS}
    values.update({"doc_id": doc_id, "d_item": item, "d_valor": amount, "doc_motivo": ""})
    return [values[c] for c in ERP_COLUMNS]


ROWS = [_row("1", " Café, grande ", "3.50"), _row("2", "TÉ", "1.00"), _row("3", "pan  ", "0.75")]


def _by_doc(df):
    return {r.doc_id: r for r in df.collect()}


def _check(got, rows=ROWS, line_offset=0):
    assert len(got) == len(rows)
    for i, row in enumerate(rows, start=1):
        r = got[row[0]]
        assert r.d_item == row[ERP_COLUMNS.index("d_item")]
        assert r.d_valor == row[ERP_COLUMNS.index("d_valor")]
        assert r.doc_motivo is None
        assert r.d_orden == row[-1]
        assert r.line_no == i + line_offset


def test_headerless_semicolon(spark, tmp_path):
    (tmp_path / "7.csv").write_text("".join(";".join(r).replace(",", " ") + "\n" for r in ROWS), encoding="utf-8")
    got = _by_doc(readers.read_erp_csv(spark, str(tmp_path)))
    rows = [[v.replace(",", " ") for v in r] for r in ROWS]
    _check(got, rows)


def test_headed_files_in_both_styles(spark, tmp_path):
    import csv
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow([c.upper() for c in ERP_COLUMNS])
    w.writerows(ROWS)
    (tmp_path / "1.csv").write_text(buf.getvalue(), encoding="utf-8")
    semi_rows = [[v.replace(",", " ") for v in r] for r in ROWS]
    head = ";".join(f" {c} " for c in ERP_COLUMNS)
    (tmp_path / "2.csv").write_text(head + "\n" + "".join(";".join(r) + "\n" for r in semi_rows), encoding="utf-8")
    df = readers.read_header_csv(spark, str(tmp_path))
    by_file = {}
    for r in df.collect():
        by_file.setdefault(os.path.basename(r.path), {})[r.doc_id] = r
    _check(by_file["1.csv"])
    _check(by_file["2.csv"], semi_rows)


def test_mapped_names(spark, tmp_path):
    head = "\t".join(f"campo_{k}" for k in range(1, 33))
    (tmp_path / "3.txt").write_text(head + "\n" + "".join("\t".join(r) + "\n" for r in ROWS), encoding="utf-8")
    mapping = {f"campo_{k}": c for k, c in enumerate(ERP_COLUMNS, start=1)}
    _check(_by_doc(readers.read_delimited_mapped(spark, str(tmp_path), mapping)))
    with pytest.raises(readers.MissingColumns, match="d_valor"):
        readers.read_delimited_mapped(spark, str(tmp_path), {k: v for k, v in mapping.items() if v != "d_valor"})


def test_gzip_with_any_suffix(spark, tmp_path):
    text = "".join(";".join(r).replace(",", " ") + "\n" for r in ROWS).encode("utf-8")
    for name in ("4.csv.gz", "5.CSV.GZ", "6"):
        (tmp_path / name).write_bytes(gzip.compress(text))
    (tmp_path / "9.csv.gz").write_bytes(gzip.compress(text)[:20])  # a truncated file
    df = readers.read_gzip_csv(spark, str(tmp_path))
    counts = {os.path.basename(r.path): r["count"] for r in df.where("problem IS NULL").groupBy("path").count().collect()}
    assert counts == {"4.csv.gz": 3, "5.CSV.GZ": 3, "6": 3}
    assert [os.path.basename(r.path) for r in df.where("problem IS NOT NULL").collect()] == ["9.csv.gz"]


def _xlsx(rows, more_cells="", styles=None) -> bytes:
    strings = sorted({v for r in rows for v in r if v})
    index = {s: i for i, s in enumerate(strings)}
    sheet = "".join(
        f'<row r="{i}">' + "".join(
            f'<c r="{chr(65 + j) if j < 26 else "A" + chr(65 + j - 26)}{i}" t="s"><v>{index[v]}</v></c>'
            for j, v in enumerate(r) if v) + (more_cells if i > 1 else "") + "</row>"
        for i, r in enumerate(rows, start=1))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns}><sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        if styles:
            zf.writestr("xl/styles.xml", f"<styleSheet {ns}>{styles}</styleSheet>")
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")
    return buf.getvalue()


def test_excel_with_and_without_header(spark, tmp_path):
    (tmp_path / "10.xlsx").write_bytes(_xlsx([[c.upper() for c in ERP_COLUMNS]] + ROWS))
    (tmp_path / "11.xlsx").write_bytes(_xlsx([r + ["x", "y"] for r in ROWS]))
    (tmp_path / "12.xlsx").write_bytes(_xlsx([r[:30] for r in ROWS]))
    by_file = {}
    for r in readers.read_excel(spark, str(tmp_path)).collect():
        by_file.setdefault(os.path.basename(r.path), {})[r.doc_id] = r
    _check(by_file["10.xlsx"])
    _check(by_file["11.xlsx"])
    assert all(r.d_orden is None and r.d_impuesto is None for r in by_file["12.xlsx"].values())
    assert sorted(r.line_no for r in by_file["12.xlsx"].values()) == [1, 2, 3]


def test_mixed_landing_folder(spark, tmp_path):
    semi = "".join(";".join(r).replace(",", " ") + "\n" for r in ROWS)
    (tmp_path / "20.csv").write_text(semi, encoding="utf-8")
    head = ",".join(c.upper() for c in ERP_COLUMNS)
    (tmp_path / "21.csv").write_text(head + "\n" + semi.replace(";", ","), encoding="utf-8")
    (tmp_path / "22.csv.gz").write_bytes(gzip.compress(semi.encode("utf-8")))
    (tmp_path / "23").write_bytes(gzip.compress(semi.encode("utf-8")))
    (tmp_path / "24.xlsx").write_bytes(_xlsx(ROWS))
    df = readers.read_exports(spark, str(tmp_path))
    counts = {os.path.basename(r.path): r["count"] for r in df.groupBy("path").count().collect()}
    assert counts == {"20.csv": 3, "21.csv": 3, "22.csv.gz": 3, "23": 3, "24.xlsx": 3}
    assert df.filter("d_valor is null").count() == 0


def _sales_row(**values) -> dict[str, str]:
    return {"fecha_negocio": "2024-01-02", "d_valor": "2.5", "doc_ruc_compania": "1"} | values


def test_date_and_number_cells_read_like_text(spark, tmp_path):
    styles = ('<numFmts><numFmt numFmtId="170" formatCode="[$-409]d/mmm/yy"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="22"/></cellXfs>')
    cells = ('<c r="B2" s="1"><v>45293</v></c><c r="C2"><v>1.2345678E7</v></c>'
             '<c r="D2" s="2"><v>45293.75</v></c><c r="E2"><v>0.10000000000000001</v></c>')
    (tmp_path / "1.xlsx").write_bytes(_xlsx(
        [["DOC_ID", "FECHA_NEGOCIO", "D_VALOR", "DOC_FECHA", "D_CANTIDAD"], ["7"]], cells, styles))
    row = readers.read_excel(spark, str(tmp_path)).first()
    assert (row.doc_id, row.fecha_negocio, row.d_valor) == ("7", "2024-01-02", "12345678")
    assert (row.doc_fecha, row.d_cantidad) == ("2024-01-02 18:00:00", "0.1")


def test_folder_loads_whole_files_and_reports_the_others(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    names, row = list(_sales_row()), list(_sales_row().values())
    wide = ",".join([f"note_{k}" for k in range(600)] + names) + "\n" + ",".join(["-"] * 600 + row) + "\n"
    (folder / "wide.Csv").write_text(wide)
    (folder / "broken_line.csv").write_text(";".join(names + ["D_ITEM"]) + "\n" + ";".join(row) + ';"two\nlines"\n')
    mapped = "a\tb\tc\n" + "\t".join(row) + "\n"
    (folder / "mapped.gz").write_bytes(gzip.compress(mapped.encode()))
    (folder / "cut.csv.gz").write_bytes(gzip.compress(wide.encode() * 50)[:-20])
    (folder / "cut.xlsx").write_bytes(_xlsx([names, row])[:-200])
    (folder / "old.xls").write_bytes(b"\xd0\xcf\x11\xe0" + b"\0" * 100)
    (folder / "open_quote.csv").write_text(";".join(names) + "\n" + ";".join(row) + '\n"never;closed\n')
    (folder / "header_only.csv").write_text(";".join(names) + "\n")
    (folder / "blank.csv").write_text("\n")
    out = str(tmp_path / "lines")
    report = load_exports(spark, str(folder), out, dict(zip("abc", names)))
    found = {os.path.basename(r.path): r for r in report.collect()}
    assert len(found) == 9
    loaded = {"wide.Csv", "broken_line.csv", "mapped.gz"}
    for name, r in found.items():
        expected = (1, 1, 2.5, "loaded", False) if name in loaded else (0, 0, 0.0, "failed", True)
        assert (r.rows_read, r.rows_valid, float(r.sales), r.status, r.problem is not None) == expected, name
    kept = spark.read.parquet(out).where("reason = 'kept'")
    assert kept.count() == 3 and kept.where("item = 'two\nlines'").count() == 1


def _csv(rows, sep=";", head=()):
    out = io.StringIO()
    csv.writer(out, delimiter=sep, lineterminator="\n").writerows([*head, *rows])
    return out.getvalue()


@pytest.mark.parametrize("item", ["plain", 'a "quoted"; item\nover two lines'])
def test_large_files_go_through_sparks_reader(spark, tmp_path, monkeypatch, item):
    rows = [[*_row(str(i), f"{item} {i}", "1.00"), f"new {i}", ""] for i in range(400)]
    (tmp_path / "large.csv").write_text(_csv(rows), encoding="utf-8")
    (tmp_path / "small.csv").write_text(_csv([[*_row("small", "x", "2.00"), "new", "er"]]), encoding="utf-8")
    (tmp_path / "open.csv").write_text(_csv(rows) + '"never closed', encoding="utf-8")
    want = spark_rows(readers.read_erp_csv(spark, str(tmp_path), extra=2))
    monkeypatch.setattr(readers, "LARGE_FILE", 5000)
    monkeypatch.setattr(readers, "_whole_text_rows", lambda content, delimiter: readers._text_rows(content[:5000], delimiter))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = readers.read_erp_csv(spark, str(tmp_path), extra=2)
        assert spark_rows(got) == want and got.where("extra_0 = 'new 7' AND line_no = 8").count() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_file_with_header(spark, tmp_path, monkeypatch):
    names = [f" {c} " for c in reversed(ERP_COLUMNS)]
    rows = [[*reversed(_row(str(i), "x", "1.00")), "more"] for i in range(300)]
    (tmp_path / "a.csv").write_text("\ufeff" + _csv(rows, ",", [[*names, "new"]]), encoding="utf-8")
    want = spark_rows(readers.read_header_csv(spark, str(tmp_path)))
    monkeypatch.setattr(readers, "LARGE_FILE", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark_rows(readers.read_header_csv(spark, str(tmp_path))) == want
        kept = readers.read_large_csv(spark, str(tmp_path / "a.csv"), extra=2)
        assert kept.where("extra_0 = 'more' AND extra_1 IS NULL").count() == 300
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_history_file_is_loaded_or_refused(spark, tmp_path):
    good = dict(zip(ERP_COLUMNS, _row("1", "x", "2.00"))) | {"fecha_negocio": "2024-01-02", "doc_anulada": "0", "d_major": "1"}
    (tmp_path / "a.csv").write_text(_csv([[*good.values(), "till 4"], [*_row("2", "y", "1"), "till 5"]]), encoding="utf-8")
    (tmp_path / "b.csv").write_text(_csv([_row("2", "y", "1")]) + '"', encoding="utf-8")
    out = str(tmp_path / "table")
    table, counts = load_history(spark, str(tmp_path / "a.csv"), out)
    assert counts == {"rows_read": 2, "rows_kept": 1} and [r.extra_0 for r in table.collect()] == ["till 4"]
    with pytest.raises(NoCleanLines, match="never closed"):
        load_history(spark, str(tmp_path / "b.csv"), out)
    assert table.count() == 1


def _workbook(sheet: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", "<workbook/>")
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_any_way_to_write_a_sheet_gives_the_same_rows():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rows = ('<row r="2" spans="1:3"><c r="A2" t="inlineStr"><is><t xml:space="preserve"> a &amp; b\r\n</t></is></c><c r="B2" s="1"/>'
            '<c r="C2"><v>1.50</v></c></row><row r="4"/><row r="5"><c r="AB5" t="str"><v>x</v></c></row>'
            '<row r="6"><c r="A6" t="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r></is></c><c r="B6"><f>1+1</f><v>2</v></c></row>'
            '<row><c t="inlineStr"><is><t>unnumbered</t></is></c></row><row r="9"/>')
    expected = [(2, [" a & b\n", None, "1.50"]), (4, []), (5, [None] * 27 + ["x"]), (6, ["two runs", "2"]),
                (7, ["unnumbered"]), (9, [])]
    prefixed = re.sub(r"<(/?)(\w)", r"<\1x:\2", f"<worksheet><sheetData>{rows}</sheetData></worksheet>")
    sheets = [f"<worksheet {main}><cols/><sheetData>{rows}</sheetData><rowBreaks/></worksheet>",
              f"<worksheet {main}><sheetData><!-- </row> -->{rows}</sheetData></worksheet>",
              prefixed.replace("<x:worksheet", f"<x:worksheet {main.replace('=', ':x=', 1)}", 1)]
    for sheet in sheets:
        assert list(sheet_rows(_workbook(sheet))) == expected


def test_rows_of_plain_cells_need_no_tree(monkeypatch):
    data = _xlsx([[f"{r}-{c}" for c in range(30)] for r in range(20_000)])
    monkeypatch.setattr(workbooks.ElementTree, "iterparse", None)
    assert sum(1 for _, cells in sheet_rows(data) if len(cells) == 30) == 20_000


def test_sheet_damaged_at_its_end_gives_no_rows():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    row = '<row r="1"><c r="A1"><v>1</v></c></row>'
    with pytest.raises(workbooks.WORKBOOK_ERRORS):
        next(sheet_rows(_workbook(f"<worksheet {main}><sheetData>{row}</sheetData>")))


def test_text_without_quotes_is_parsed_once(monkeypatch):
    passes, text_rows = [], readers._text_rows
    monkeypatch.setattr(readers, "_text_rows", lambda *args: passes.append(1) or text_rows(*args))
    for content, want in ((b"a;b\n1;2\n", 1), (b'a;b\n"1";2\n', 2)):
        for stored in (content, gzip.compress(content)):
            passes.clear()
            assert [row for _, row in readers._whole_text_rows(stored, ";")] == [["a", "b"], ["1", "2"]]
            assert len(passes) == want
    with pytest.raises(EOFError):
        readers._whole_text_rows(gzip.compress(b"a;b\n" * 1000)[:-12], ";")
