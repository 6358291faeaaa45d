"""Survey workbooks (``.xlsx``) as raw panel rows.

Spark lists the workbook files (``binaryFile``); each task opens its
files with the standard-library ``zipfile`` and XML parser and emits one
row per sheet row of the first worksheet, every cell as text.  The header
row names the columns; ``normalize_headers`` maps the published names to
the panel's raw schema, so the rows then go through the usual ingest rules.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropsentinel.session import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Published header names (after trimming) and the panel columns they fill.
HEADER_NAMES = {
    "Region": "region",
    "crop type": "crop",
    "Year": "year",
    "Area cultivated(Ha)": "area_ha",
    "Production(kg)": "production_kg",
    "Yeild (kg/ha)": "yield_kg_ha",
    "Yield (kg/ha)": "yield_kg_ha",
    "Region_Growth_Rate": "region_growth_rate",
    "Crop_Trend": "crop_trend",
}

SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(1-based row number, cell texts) of the first worksheet of an ``.xlsx`` file."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        target = "xl/worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in z.namelist():
            rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            for rel in rels:
                if rel.get("Id") == first.get(_REL):
                    t = rel.get("Target").lstrip("/")
                    target = t if t.startswith("xl/") else f"xl/{t}"
        sheet = ElementTree.fromstring(z.read(target))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                text = v.text if v is not None else None
            values[_column_index(c.get("r"))] = text
        width = max(values) + 1 if values else 0
        rows.append((int(row.get("r")), [values.get(i) for i in range(width)]))
    return rows


def read_workbook_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per sheet row of every workbook under ``path`` (cells as text).

    ``reported_at`` is the file's modification time (the release time when
    the publisher does not state one).
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "modificationTime", "content")
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for p, modified, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                name = p.rsplit("/", 1)[-1]
                for number, cells in sheet_rows(bytes(content)):
                    out.append((p, name, number, cells, pd.Timestamp(modified).tz_localize(None)))
            yield pd.DataFrame(out, columns=["path", "source_file", "sheet_row", "cells", "reported_at"])

    return files.mapInPandas(decode, SHEET_ROW_SCHEMA)


def normalize_headers(rows: DataFrame, names: dict[str, str] = HEADER_NAMES) -> DataFrame:
    """Raw panel rows from sheet rows: the header row names the columns.

    Header cells are trimmed and mapped through ``names``; missing columns
    are NULL.  Every file keeps its own header, so files may order their
    columns differently; files of one name in two folders stay apart.
    """
    from cropsentinel.sources.panel import RAW_PANEL_SCHEMA

    header = rows.filter(F.col("sheet_row") == 1).select(
        "path", F.transform("cells", lambda c: F.trim(c)).alias("_header")
    )
    body = rows.filter(F.col("sheet_row") > 1).join(header, "path")
    out = []
    for field in RAW_PANEL_SCHEMA.fields:
        if field.name in ("source_file", "sheet_row", "reported_at"):
            out.append(F.col(field.name).cast(field.dataType))
            continue
        sources = [h for h, target in names.items() if target == field.name]
        value = F.lit(None).cast("string")
        for h in sources:
            pos = F.array_position("_header", h)
            value = F.coalesce(value, F.when(pos > 0, F.try_element_at("cells", pos.cast("int"))))
        if isinstance(field.dataType, T.StringType):
            out.append(value.alias(field.name))
        else:
            out.append(F.trim(value).try_cast(field.dataType).alias(field.name))
    return body.select(*out)
