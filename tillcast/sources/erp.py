"""The ERP export layout."""

from __future__ import annotations

from pyspark.sql import types as T

#: The 32 positional fields of an ERP invoice-line export, in file order
#: (lower-cased names of the ERP's own column headers).
ERP_COLUMNS = (
    "doc_id", "doc_num", "doc_fecha", "fecha_negocio", "cl_num", "de_num",
    "doc_autorizacion", "doc_punto_emision", "doc_serie_sucursal", "doc_serie_pemision",
    "doc_anulada", "doc_motivo", "doc_base_cero", "doc_base_dif_cero", "doc_base_no_iva",
    "doc_base_exento", "doc_monto_iva", "doc_propina", "doc_iva_porc", "doc_compania",
    "doc_ruc_compania", "d_num", "d_tipo", "d_codigo", "d_item", "d_family", "d_major",
    "d_price_level", "d_cantidad", "d_valor", "d_impuesto", "d_orden",
)

#: Header names that mark a CSV export as headed (upper-cased, trimmed).
HEADER_MARKERS = ("DOC_ID", "DOC_FECHA", "FECHA_NEGOCIO", "D_VALOR", "D_ITEM")

#: Header names that mark an Excel sheet's first row as a header.
EXCEL_HEADER_MARKERS = HEADER_MARKERS + ("DOC_NUM",)

#: Columns the cleaning and the rollups cannot do without.
REQUIRED_COLUMNS = ("fecha_negocio", "d_valor", "doc_ruc_compania")

#: All 32 fields as nullable strings: exports are read without inference.
ERP_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ERP_COLUMNS])


def positional_names(n_fields: int) -> list[str]:
    """Names for a headerless row of ``n_fields`` cells: a prefix of the ERP
    names, then ``extra_0``, ``extra_1``, ... for surplus cells."""
    names = list(ERP_COLUMNS[:n_fields])
    names += [f"extra_{i}" for i in range(max(0, n_fields - len(ERP_COLUMNS)))]
    return names
