"""Format and CSV-layout detection for files in a landing folder.

Works on a folder listing with ``path`` and the first bytes of each file
(``head``), as kept by the landing process or as ``binaryFile`` gives for a
prefix. Everything but inflating a gzip prefix is a built-in expression.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.sources.erp import HEADER_MARKERS

#: Magic bytes of zip (``.xlsx``) and gzip files.
ZIP_MAGIC = "504B0304"
GZIP_MAGIC = "1F8B"
#: Delimiters considered for a CSV export; ';' wins ties and empty lines.
DELIMITERS = (";", ",", "\t")
#: Fields of a headerless ERP export.
ERP_FIELD_COUNT = 32


def _lower_path(path: str | Column) -> Column:
    return F.lower(F.col(path) if isinstance(path, str) else path)


def file_format(path: str | Column = "path", head: str | Column = "head") -> Column:
    """``xlsx`` for ``.xlsx``/``.xls``, ``gzip`` for ``.gz`` (case ignored);
    otherwise by magic bytes: zip is ``xlsx``, gzip is ``gzip``; else ``csv``."""
    p = _lower_path(path)
    magic = F.hex(F.substring(F.col(head) if isinstance(head, str) else head, 1, 4))
    return (
        F.when(p.endswith(".xlsx") | p.endswith(".xls"), "xlsx")
        .when(p.endswith(".gz"), "gzip")
        .when(magic.startswith(ZIP_MAGIC), "xlsx")
        .when(magic.startswith(GZIP_MAGIC), "gzip")
        .otherwise("csv")
    )


def is_spreadsheet(path: str | Column = "path") -> Column:
    p = _lower_path(path)
    return p.endswith(".xlsx") | p.endswith(".xls")


def _inflate(data: bytes | None) -> bytes | None:
    """Inflate a gzip prefix as far as it goes; other bytes pass through."""
    if data is None:
        return None
    data = bytes(data)
    if data[:2] != b"\x1f\x8b":
        return data
    out = []
    inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
    step = 64
    for i in range(0, len(data), step):
        try:
            out.append(inflater.decompress(data[i:i + step]))
        except zlib.error:
            break
        if inflater.eof:
            break
    return b"".join(out)


def _read_batch(heads: pd.Series) -> pd.Series:
    return heads.map(lambda head: None if head is None else (_inflate(head) or b"").decode("utf-8", "replace"))


def text_prefix(heads: Column) -> Column:
    """Text of the first bytes of files, over Arrow batches: gzip prefixes are
    inflated, and a character that the prefix cuts off is marked as broken."""
    return F.pandas_udf(_read_batch, "string")(heads)


def _count(line: Column, ch: str) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(ch), F.lit("")))


def csv_layout(head: str | Column = "head") -> dict[str, Column]:
    """Delimiter, field count and layout of a text file from its first bytes.

    The first line is the text up to the first newline. The delimiter is the
    most frequent of ';', ',' and tab in it (';' on ties or when none occurs).
    The layout is ``header`` when a field, trimmed and upper-cased, names a
    known ERP column; ``erp`` when the line has 32 fields; else ``unknown``.
    """
    h = F.col(head) if isinstance(head, str) else head
    text = text_prefix(h)
    line = F.substring_index(F.coalesce(text, F.lit("")), "\n", 1)
    semi, comma, tab = (_count(line, d) for d in DELIMITERS)
    delimiter = (
        F.when((comma > semi) & (comma > tab), F.lit(","))
        .when((tab > semi) & (tab > comma), F.lit("\t"))
        .otherwise(F.lit(";"))
    )
    fields = F.split(line, F.when(delimiter == "\t", F.lit("\t")).otherwise(delimiter), -1)
    markers = F.array(*[F.lit(m) for m in HEADER_MARKERS])
    named = F.exists(fields, lambda f: F.array_contains(markers, F.upper(F.trim(f))))
    n_fields = F.size(fields).cast("int")
    layout = F.when(named, "header").when(n_fields == ERP_FIELD_COUNT, "erp").otherwise("unknown")
    return {"delimiter": delimiter, "n_fields": n_fields, "layout": layout}


def detect_csv_layout(listing: DataFrame) -> DataFrame:
    """One row per text file of the listing (spreadsheets excluded) with its
    delimiter, field count and layout."""
    from tillcast.session import python_workers

    python_workers(listing.sparkSession)
    cols = csv_layout("head")
    return listing.filter(~is_spreadsheet("path")).select(
        "file_id", cols["delimiter"].alias("delimiter"), cols["n_fields"].alias("n_fields"),
        cols["layout"].alias("layout"))
