"""Decoding of stored candidate replies, entirely as JVM expressions.

A reply body is JSON whose ``data.results`` member holds XML text: a
``busqueda`` root with zero or more ``fila`` children in rank order, each with a
``numero_refax`` (product code) and optionally an ``aplicacion`` (fitment id).

``decode_replies`` turns a body into a status and the hit list:

* ``failed``: no body, not JSON, no text at ``data.results``, malformed XML or
  a root other than ``busqueda``;
* ``empty``: a root with no child, no attribute and only whitespace text;
* ``bad_shape``: other content but no ``fila``, or one of the first ``cap``
  ``fila`` lacks a ``numero_refax`` element;
* ``ok``: everything else; ``n_results`` counts every ``fila`` (uncapped).

``from_xml`` does the XML work. It does not check the root's name nor
trailing content after the root, and it cannot tell an empty root from one
with other content, so anchored regular expressions settle those cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIT_CAP = 30

HIT_TYPE = "array<struct<sku:string,fitment_id:bigint>>"

_XML_SCHEMA = "fila ARRAY<STRUCT<numero_refax: STRING, aplicacion: STRING>>, _corrupt_record STRING"
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

_WS = r"[ \t\r\n]*"
_PROLOG = _WS + r"(?:<\?xml[^>]*\?>)?" + _WS
# Name of the document's root element, after an optional XML declaration.
_ROOT_NAME = "^" + _PROLOG + r"<([^ \t\r\n/>]+)"
# A busqueda root holding nothing but whitespace.
_EMPTY_ROOT = "^" + _PROLOG + r"<busqueda" + _WS + r"(?:/>|>" + _WS + r"</busqueda" + _WS + r">)" + _WS + "$"
# What follows the document's last "<": the root closes there, then only
# whitespace comes.
_ROOT_CLOSED = r"^(?:/busqueda" + _WS + "|busqueda[^>]*/)>" + _WS + "$"
_COMMENT = r"<!--[^-]*+(?:-[^-]++)*+-->"
# Tags that differ from the known names in letter case only.
_NAMES = "fila|numero_refax|aplicacion"
_OTHER_CASE = rf"(</?)(?!(?:{_NAMES})[ \t\r\n/>])((?i:{_NAMES})(?=[ \t\r\n/>]))"


_JSON_SCHEMA = "array<struct<data: struct<results: string>, last: boolean>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def reply_xml(body: Column) -> Column:
    """XML text held at ``data.results`` of a JSON reply, without comments.

    Null if absent, or if the body is not exactly one JSON value: it is read as the
    first entry of a list with an end mark, which any other text breaks or moves.
    ``from_xml`` ignores the case of names, so tags like ``<Fila>`` get another
    name here.
    """
    entries = F.from_json(F.concat(F.lit("["), body, F.lit(',{"last":true}]')), _JSON_SCHEMA, _STRICT_JSON)
    xml = F.when((F.size(entries) == 2) & entries[1]["last"], entries[0]["data"]["results"])
    return F.regexp_replace(F.regexp_replace(xml, _COMMENT, ""), _OTHER_CASE, "$1_$2")


def fitment_value(text: Column) -> Column:
    """Fitment id of a hit: 0 when the element is absent, null when it is
    empty or not an integer."""
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.when(F.trim(text).rlike(r"^[+-]?[0-9]+$"), F.trim(text).try_cast("bigint"))
    )


def decode_replies(df: DataFrame, body: str = "body", cap: int = HIT_CAP) -> DataFrame:
    """Add ``status``, ``n_results`` and ``hits`` decoded from column ``body``.

    ``n_results`` is uncapped: 0 for ``empty``, null unless ``ok`` or
    ``empty``. ``hits`` lists every ``fila`` in document order as
    ``(sku, fitment_id)``; it is empty for ``empty`` replies and null unless
    ``ok``. The XML is parsed once per row: each stage is its own projection,
    and Spark keeps a projection apart when merging it would repeat the
    parse.
    """
    cols = df.columns
    staged = df.withColumn("_xml", reply_xml(F.col(body))).withColumn(
        "_parsed", F.from_xml(F.col("_xml"), _XML_SCHEMA, _XML_OPTIONS)
    )
    xml = F.col("_xml")
    rows = F.col("_parsed.fila")
    well_formed = (
        xml.isNotNull()
        & F.col("_parsed._corrupt_record").isNull()
        & (F.regexp_extract(xml, _ROOT_NAME, 1) == F.lit("busqueda"))
        & F.substring_index(xml, "<", -1).rlike(_ROOT_CLOSED)
    )
    missing_code = F.exists(
        F.slice(F.coalesce(rows, F.array()), 1, cap),
        lambda r: r.isNull() | r.getField("numero_refax").isNull(),
    )
    staged = staged.withColumn(
        "_status",
        F.when(~F.coalesce(well_formed, F.lit(False)), F.lit("failed"))
        .when(xml.rlike(_EMPTY_ROOT), F.lit("empty"))
        .when(rows.isNull() | (F.size(rows) == 0) | missing_code, F.lit("bad_shape"))
        .otherwise(F.lit("ok")),
    )
    hits = F.transform(
        rows,
        lambda r: F.struct(
            F.nullif(r.getField("numero_refax"), F.lit("")).alias("sku"),
            fitment_value(r.getField("aplicacion")).alias("fitment_id"),
        ),
    )
    status = F.col("_status")
    decoded = F.struct(
        status.alias("status"),
        F.when(status == "ok", F.size(rows).cast("bigint"))
        .when(status == "empty", F.lit(0).cast("bigint"))
        .alias("n_results"),
        F.when(status == "ok", hits).when(status == "empty", F.array().cast(HIT_TYPE)).alias("hits"),
    )
    # The decoded columns come out of a one-row generator. A filter on them
    # then stays above the parse; through a plain projection Spark would push
    # it below, inlining the parse into the filter and parsing every body
    # twice, the first time before any repartition that spreads the work.
    return staged.select(
        *[F.col(c) for c in cols if c not in ("status", "n_results", "hits")],
        F.inline(F.array(decoded)),
    )
