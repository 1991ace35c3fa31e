"""Readers for the ERP's export formats, all to one schema: the 32 ERP
fields as nullable strings (no inference), the source ``path``, the data
row's position ``line_no`` in its file (from 1), and ``problem``.

The ERP writes one export per branch and month, so a folder holds many small
files: Spark spreads the files over tasks, and each task streams the rows of
one file at a time. A file is read in one go because quoted fields may hold
line breaks. Formats are told by a file's first bytes, not by its name. Text
files over ``LARGE_FILE`` bytes go through Spark's own CSV source, which
streams them and so has no limit to their size.

No file is lost without a word. A file that is damaged, holds no rows or has
a header without any known name gives a single row with its ``path`` and the
``problem``, and none of its own; data rows have a null ``problem``. (Files of
zero bytes are the exception: Spark passes over them.)

Column names come from a header row when the file has one (matched after
trimming and upper-casing, so ``' doc_id '`` is ``DOC_ID``), from a caller's
mapping for unknown names, or from position for headerless exports. Fields
that the ERP's 32 do not cover are kept as ``extra_0``, ``extra_1`` ... where a
reader is asked for some.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, chain, islice
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import python_workers
from tillcast.sources.erp import ERP_COLUMNS, EXCEL_HEADER_MARKERS, REQUIRED_COLUMNS
from tillcast.sources.formats import DELIMITERS
from tillcast.sources.workbooks import WORKBOOK_ERRORS, sheet_rows

OUTPUT_COLUMNS = (*ERP_COLUMNS, "path", "line_no", "problem")
#: Bytes from which on Spark's CSV source reads a text file.
LARGE_FILE = 1 << 30
#: Workbooks, whatever the case of their suffix.
EXCEL_GLOB = "*.[xX][lL][sS]*"
#: Rows handed to Spark at a time.
BATCH_ROWS = 5000
#: Bytes of a text file that are looked at together.
BLOCK = 1 << 20

_GZIP, _ZIP, _OLD_WORKBOOK = b"\x1f\x8b", b"PK\x03\x04", b"\xd0\xcf\x11\xe0"
_END = "\0end of file\0"

Rows = Iterator[tuple[int, list[str | None]]]


def output_columns(extra: int = 0) -> list[str]:
    """Columns of what readers return, with ``extra`` fields beyond the ERP's."""
    return [*OUTPUT_COLUMNS, *(f"extra_{i}" for i in range(extra))]


class MissingColumns(ValueError):
    """Raised when a mapping lacks columns the cleaning needs."""


class UnreadableFile(ValueError):
    """A file that cannot be read in full."""


def _delimiter_of(line: str) -> str:
    """The most frequent delimiter of a line; ``;`` on ties."""
    most = max(line.count(d) for d in DELIMITERS)
    best = [d for d in DELIMITERS if line.count(d) == most]
    return best[0] if len(best) == 1 else ";"


def _inflated(content: bytes) -> IO[bytes]:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content.startswith(_GZIP) else raw


def _text_rows(content: bytes, delimiter: str | None) -> Rows:
    """Numbered rows of a plain or gzip-compressed text file, inflated as they
    are read. Blank lines are dropped; numbering counts them."""
    csv.field_size_limit(sys.maxsize)
    stream = io.TextIOWrapper(_inflated(content), encoding="utf-8-sig", errors="replace", newline="")
    first = stream.readline()
    for number, row in enumerate(csv.reader(chain([first], stream, [_END]),
                                            delimiter=delimiter or _delimiter_of(first)), start=1):
        if row and row != [_END]:
            if row[-1].endswith(_END):
                raise UnreadableFile("a quoted field is never closed")
            yield number, row


def _whole_text_rows(content: bytes, delimiter: str | None) -> Rows:
    """As ``_text_rows``, after one pass that finds damage anywhere in the file.
    Where no field is quoted, only the compression can be damaged."""
    stream = _inflated(content)
    if any(b'"' in block for block in iter(lambda: stream.read(BLOCK), b"")):
        for _ in _text_rows(content, delimiter):
            pass
    return _text_rows(content, delimiter)


def _rows(content: bytes, delimiter: str | None) -> Rows:
    if content.startswith(_OLD_WORKBOOK):
        raise UnreadableFile("a workbook in the format before .xlsx")
    return sheet_rows(content) if content.startswith(_ZIP) else _whole_text_rows(content, delimiter)


def _named_positions(names: list[str], mapping: Mapping[str, str], extra: int) -> list[int | None]:
    """Where each ERP column stands among a header's names, then the first others."""
    renamed = [mapping.get(n, n) for n in names]
    positions = [renamed.index(c.upper()) if c.upper() in renamed else None for c in ERP_COLUMNS]
    if positions == [None] * len(positions):
        raise UnreadableFile("the header holds no known column name")
    others = [i for i in range(len(names)) if i not in positions][:extra]
    return positions + others + [None] * (extra - len(others))


def _layout(cells: Sequence[str | None], header: bool | None, mapping: Mapping[str, str],
            extra: int) -> tuple[bool, list[int | None]]:
    """Whether a file's first row names its columns, and where each output field stands."""
    names = [(c or "").strip().upper() for c in cells]
    if header or (header is None and any(n in EXCEL_HEADER_MARKERS or n in mapping for n in names)):
        return True, _named_positions(names, mapping, extra)
    return False, list(range(len(ERP_COLUMNS) + extra))


def _export_rows(content: bytes, delimiter: str | None, header: bool | None, mapping: Mapping[str, str],
                 extra: int) -> Iterator:
    """The fields and the line number of each data row of one file."""
    rows = _rows(content, delimiter)
    head = next(rows, None)
    if head is None:
        raise UnreadableFile("no rows")
    start, cells = head
    named, positions = _layout(cells, header, mapping, extra)
    if not named:
        rows, start = chain([head], rows), start - 1
    for number, cells in rows:
        width = len(cells)
        yield [cells[p] or None if p is not None and p < width else None for p in positions], number - start


def _batch(path: str, rows: list) -> pa.RecordBatch:
    fields = [pa.array(column, pa.string()) for column in zip(*(fields for fields, _ in rows))]
    known, extra = fields[:len(ERP_COLUMNS)], fields[len(ERP_COLUMNS):]
    return pa.RecordBatch.from_arrays(
        [*known, pa.array([path] * len(rows), pa.string()), pa.array([n for _, n in rows], pa.int64()),
         pa.nulls(len(rows), pa.string()), *extra], names=output_columns(len(extra)))


def _problem(path: str, error: Exception, extra: int) -> pa.RecordBatch:
    row = {"path": path, "problem": str(error) or type(error).__name__}
    return pa.RecordBatch.from_arrays(
        [pa.array([row.get(c)], pa.int64() if c == "line_no" else pa.string()) for c in output_columns(extra)],
        names=output_columns(extra))


def _file_reader(delimiter: str | None, header: bool | None, names: Mapping[str, str], extra: int) -> Callable:

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                path = path.as_py()
                try:
                    rows = _export_rows(content.as_py(), delimiter, header, names, extra)
                    block = list(islice(rows, BATCH_ROWS))
                    if not block:
                        raise UnreadableFile("no data rows")
                    while block:
                        yield _batch(path, block)
                        block = list(islice(rows, BATCH_ROWS))
                except (UnreadableFile, OSError, zlib.error, csv.Error, *WORKBOOK_ERRORS) as error:
                    yield _problem(path, error, extra)

    return read


def _fields(extra: int) -> list[tuple[str, str]]:
    return [(c, "long" if c == "line_no" else "string") for c in output_columns(extra)]


def _upper(mapping: Mapping[str, str] | None) -> dict[str, str]:
    return {k.strip().upper(): v.strip().upper() for k, v in (mapping or {}).items()}


def first_row(spark: SparkSession, path: str, delimiter: str | None = None) -> tuple[str, list[str]]:
    """Delimiter and fields of a text file's first row, from its first lines."""
    lines = [r.value.removeprefix("\ufeff") + "\n" for r in spark.read.text(path).head(100)]
    if not lines:
        raise UnreadableFile("no rows")
    if lines[0].startswith(("\x1f", "PK\x03\x04", "\ufffd\ufffd\x11")):
        raise UnreadableFile("a compressed file or workbook of this size needs a suffix that Spark can expand")
    delimiter = delimiter or _delimiter_of(lines[0])
    return delimiter, next(csv.reader(lines, delimiter=delimiter))


def read_large_csv(spark: SparkSession, path: str, delimiter: str | None = None, header: bool | None = None,
                   mapping: Mapping[str, str] | None = None, extra: int = 0) -> DataFrame:
    """One text file of any size through Spark's CSV source. Its parts are read
    in parallel unless quoted fields hold line breaks. Blank lines have no number here."""
    lines, quotes = spark.read.text(path), F.length("value") - F.length(F.replace("value", F.lit('"')))
    parts = (lines.groupBy(F.spark_partition_id().alias("part"))
             .agg(F.count_if(F.trim("value") != "").alias("rows"), F.count_if(quotes % 2 != 0).alias("broken")).collect())
    try:
        delimiter, cells = first_row(spark, path, delimiter)
        named, positions = _layout(cells, header, _upper(mapping), extra)
        if sum(p.broken for p in parts) % 2:
            raise UnreadableFile("a quoted field is never closed")
    except UnreadableFile as error:
        made = {c: F.lit(value) for c, value in (("path", path), ("problem", str(error)))}
        return spark.range(1).select(*(made.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in _fields(extra)))
    whole = not any(p.broken for p in parts)
    fields = ", ".join(f"_{i} string" for i in range(max(len(cells), len(ERP_COLUMNS) + extra)))
    rows = spark.read.csv(path, fields, sep=delimiter, header=named, quote='"', escape='"', multiLine=not whole,
                          maxCharsPerColumn=-1)
    # The id counts the rows of a part in its low bits; earlier parts come on top.
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    if whole:
        count = {p.part: p.rows for p in parts}
        before = list(accumulate((count.get(i, 0) for i in range(max(count) + 1)), initial=0))
        number += F.get(F.lit(before), F.spark_partition_id()) - F.when(F.spark_partition_id() > 0, int(named)).otherwise(0)
    made = {"path": F.lit(path), "line_no": number}
    made |= {c: F.nullif(F.col(f"_{p}"), F.lit("")) for (c, _), p in zip(
        [f for f in _fields(extra) if f[0] not in ("path", "line_no", "problem")], positions) if p is not None}
    return rows.select(*(made.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in _fields(extra)))


def _read(spark: SparkSession, paths: str | Sequence[str], delimiter: str | None = None, header: bool | None = None,
          mapping: Mapping[str, str] | None = None, glob: str | None = None, nested: bool = False, extra: int = 0) -> DataFrame:
    python_workers(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(nested).lower())
    if glob:
        files = files.option("pathGlobFilter", glob)
    found = files.load(paths)
    read = found.where(F.col("length") <= LARGE_FILE).select("path", "content").mapInArrow(
        _file_reader(delimiter, header, _upper(mapping), extra), ", ".join(map(" ".join, _fields(extra))))
    for path, in found.where(F.col("length") > LARGE_FILE).select("path").collect():
        read = read.unionByName(read_large_csv(spark, path, delimiter, header, mapping, extra))
    return read


def check_mapping(mapping: Mapping[str, str], required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Raise ``MissingColumns`` naming each required column no name maps to."""
    targets = {v.strip().lower() for v in mapping.values()}
    missing = [c for c in required if c not in targets]
    if missing:
        raise MissingColumns("the column mapping has no source for: " + ", ".join(missing))


def read_erp_csv(spark: SparkSession, paths: str | Sequence[str], extra: int = 0) -> DataFrame:
    """Headerless ``;``-separated 32-field ERP exports, and ``extra`` fields
    that a newer ERP version adds behind them."""
    return _read(spark, paths, ";", header=False, extra=extra)


def read_header_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Exports with a header line, whatever the delimiter (found per file
    from the header), case or padding of the names."""
    return _read(spark, paths, header=True)


def read_delimited_mapped(spark: SparkSession, paths: str | Sequence[str], mapping: Mapping[str, str],
                          delimiter: str | None = "\t") -> DataFrame:
    """Exports whose header names are unknown, renamed through ``mapping``
    (file name to ERP name). Fails up front, naming them, when required
    columns have no source."""
    check_mapping(mapping)
    return _read(spark, paths, delimiter, header=True, mapping=mapping)


def read_gzip_csv(spark: SparkSession, paths: str | Sequence[str], glob: str | None = None) -> DataFrame:
    """Gzip-compressed exports in any CSV layout, with a ``.gz``/``.GZ``
    suffix or none. Each file's layout (header or positional) and delimiter
    come from its first line."""
    return _read(spark, paths, glob=glob)


def read_excel(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """First sheets of ``.xlsx`` exports. A first row holding a known name is
    a header; otherwise cells are named by position, and cells beyond the
    32nd are extra columns, which are left out."""
    return _read(spark, paths, glob=EXCEL_GLOB)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate reads of different layouts by column name, keeping
    duplicates; a column missing from one input is null there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_exports(spark: SparkSession, folder: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Every file in ``folder`` (recursively), whatever its format or name, in
    the one ERP schema. ``mapping`` renames the columns of files with unknown
    names, compressed ones and workbooks included."""
    if mapping:
        check_mapping(mapping)
    return _read(spark, folder, mapping=mapping, nested=True)
