"""File sources: delimited text, JSON and spreadsheet workbooks, read as tables.

All readers return lazy DataFrames and keep the file readers' conventions
that rule results depend on:

* CSV: every field is read as text, fields whose *whole* text is one of the
  null tokens become null (a padded token stays text), quoted white space and
  line breaks are kept, and a column whose non-null fields all read as
  decimal numbers becomes double.
* JSON: the layout (one array, a pretty-printed array, or JSON lines) is told
  apart by the first non-blank character, because the wrong reader silently
  loses data: JSON lines read as one document keep only the first record, an
  array read as lines becomes corrupt-record rows.
* Workbooks (.xlsx): a folder of workbooks is one table; each workbook is
  parsed by its own task (zip + XML from the standard library); the named
  or the first sheet is read.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections import Counter
from itertools import count
from typing import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import fs
from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.functions.text import is_decimal_text, strip_ws

ship_by_value(__name__)

# Field texts the file readers treat as missing values (whole-field match).
NULL_TOKENS = (
    "",
    "NULL",
    "NA",
    "N/A",
    "NaN",
    "nan",
    "None",
    "null",
    "n/a",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

SUPPORTED_EXTENSIONS = ("csv", "xlsx", "xls", "json")


class SourceError(ValueError):
    """A source request that cannot be read."""


def extension(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


def _column(name: str) -> Column:
    """A column by its exact name, which a header may fill with dots and quotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_tokens_to_null(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Null every text field whose whole text is a null token."""
    cols = []
    for f in df.schema.fields:
        c = _column(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def infer_numbers(df: DataFrame) -> DataFrame:
    """Turn text columns whose non-null values all read as decimal numbers
    into doubles (one aggregate pass decides, then one projection)."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df
    verdict = df.agg(
        *[
            F.bool_and(_column(c).isNull() | is_decimal_text(_column(c))).alias(c)
            for c in text_cols
        ]
    ).first()
    numeric = {c for c in text_cols if verdict[c] is None or verdict[c]}
    return df.select(
        *[
            strip_ws(_column(f.name)).cast("double").alias(f.name) if f.name in numeric else _column(f.name)
            for f in df.schema.fields
        ]
    )


def read_csv_source(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """A headered CSV file (or folder of CSV parts) with null tokens and
    number inference."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    df = null_tokens_to_null(raw)
    return infer_numbers(df) if infer else df


def _data_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fsys = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fsys.getFileStatus(p).isFile():
        return [path]
    return sorted(
        s.getPath().toString()
        for s in fsys.listStatus(p)
        if s.isFile() and not s.getPath().getName().startswith(("_", "."))
    )


def first_non_blank_char(spark: SparkSession, path: str) -> str:
    """The first character of a file that is not white space (empty for a blank file)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        while part := bytes(stream.readNBytes(1 << 16)):
            if text := part.removeprefix(b"\xef\xbb\xbf").lstrip():
                return chr(text[0])
    finally:
        stream.close()
    return ""


def _common_schema(one: T.StructType, other: T.StructType) -> T.StructType:
    """All fields of two schemas; a field of two types is read as text."""
    fields = {f.name: f for f in one}
    for f in other:
        if f.name in fields and fields[f.name].dataType != f.dataType:
            f = T.StructField(f.name, T.StringType())
        fields[f.name] = f
    return T.StructType(list(fields.values()))


def read_json_source(spark: SparkSession, path: str) -> DataFrame:
    """JSON records: in each file an array (one line or pretty-printed) or JSON lines."""
    forms: dict[str, list[str]] = {}
    for name in _data_files(spark, path):
        forms.setdefault(first_non_blank_char(spark, name), []).append(name)
    if not forms.keys() & {"[", "{"} or forms.keys() - {"[", "{", ""}:
        raise SourceError(f"{path} does not hold JSON records")

    def read(first: str, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read.option("multiLine", first == "[").option("mode", "FAILFAST")
        return (reader.schema(schema) if schema else reader).json(forms[first])

    frames = [read(first) for first in ("[", "{") if first in forms]
    if len(frames) == 2:
        schema = _common_schema(frames[0].schema, frames[1].schema)
        df = read("[", schema).unionByName(read("{", schema))
    else:
        df = frames[0]
    column_oriented = df.schema.fields and all(
        isinstance(f.dataType, (T.StructType, T.MapType))
        and all(re.fullmatch(r"\d+", g.name) for g in getattr(f.dataType, "fields", []))
        for f in df.schema.fields
    )
    if column_oriented:
        raise SourceError(f"{path} holds a column-oriented object, not records")
    return df


# --------------------------------------------------------------------------- workbooks

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for si in ET.parse(z.open("xl/sharedStrings.xml")).getroot().findall("m:si", _NS):
        out.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    return out


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> str:
    """Where a workbook keeps the named sheet, or its first one."""
    wb = ET.parse(z.open("xl/workbook.xml")).getroot()
    sheets = [s for s in wb.findall("m:sheets/m:sheet", _NS) if sheet is None or s.get("name") == sheet]
    if not sheets:
        raise SourceError(f"a workbook has no sheet {sheet!r}" if sheet else "a workbook has no sheet")
    rid = sheets[0].get(f"{{{_NS['r']}}}id")
    rels = ET.parse(z.open("xl/_rels/workbook.xml.rels")).getroot()
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)
    raise SourceError("a workbook does not hold the sheet it lists")


_XML_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str | None) -> str | None:
    """Decode the ``_xHHHH_`` escapes spreadsheet files use for characters XML
    cannot hold (control characters; ``_x005F_`` is a literal underscore)."""
    if text is None or "_x" not in text:
        return text
    return _XML_ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def workbook_rows(content: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """Cell texts of the named (else the first) sheet of an .xlsx workbook, row by row."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    rows: list[list[str | None]] = []
    m = f"{{{_NS['m']}}}"
    for _, el in ET.iterparse(z.open(_sheet_path(z, sheet)), events=("end",)):
        if el.tag != m + "row":
            continue
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(el.findall(m + "c")):
            idx = _col_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t")
            if kind == "inlineStr":
                is_ = c.find(m + "is")
                val = "".join(t.text or "" for t in is_.iter(m + "t")) if is_ is not None else None
            else:
                v = c.find(m + "v")
                val = v.text if v is not None else None
                if kind == "s" and val is not None:
                    val = strings[int(val)]
            cells[idx] = _unescape(val)
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
        el.clear()
    return rows


def _header(rows: list[list[str | None]]) -> list[str]:
    """Column names of a sheet; repeated ones are numbered (``name``, ``name.1``, ...)."""
    names = [h if h is not None else f"column_{i + 1}" for i, h in enumerate(rows[0])] if rows else []
    taken, repeats, out = set(names), Counter(), []
    for name in names:
        repeats[name] += 1
        if repeats[name] > 1:
            numbers = count(repeats[name] - 1)
            name = next(n for n in (f"{name}.{i}" for i in numbers) if n not in taken)
            taken.add(name)
        out.append(name)
    return out


def read_workbook_folder(
    spark: SparkSession, path: str, columns: list[str] | None = None, sheet: str | None = None
) -> DataFrame:
    """One sheet of each .xlsx workbook under ``path`` (the named or the first one) as one text table.

    Columns are matched by their header, whatever their order; a workbook
    without a column has nulls there.  Without ``columns``, all headers that
    occur are columns, those of the first workbook first.  Each workbook is
    parsed by its own task.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(path)
    if columns is None:

        def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for name, content in zip(batch["path"], batch["content"]):
                    found = _header(workbook_rows(bytes(content), sheet))
                    yield pd.DataFrame({"path": name, "place": range(len(found)), "name": found})

        found = files.select("path", "content").mapInPandas(headers, "path string, place int, name string")
        first = found.groupBy("name").agg(F.min(F.struct("path", "place")).alias("first")).orderBy("first").collect()
        if not first:
            raise SourceError(f"no .xlsx workbooks with a header in {path}")
        columns = [r["name"] for r in first]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = workbook_rows(bytes(content), sheet)
                places = {name: i for i, name in enumerate(_header(rows))}
                order = [places.get(c, len(places)) for c in columns]
                cells = [[row[i] if i < len(row) else None for i in order] for row in rows[1:]]
                yield pd.DataFrame(cells, columns=columns, dtype=object)

    return null_tokens_to_null(files.select("content").mapInPandas(parse, schema))


# --------------------------------------------------------------------------- requests


def check_request(spark: SparkSession, kind, table_name, file_path) -> str:
    """Outcome of a source request, first failure wins: unknown_kind,
    missing_table_name, missing_file_path, missing_file, unsupported_extension, ok."""
    if kind not in ("file", "database"):
        return "unknown_kind"
    if kind == "database":
        return "ok" if table_name else "missing_table_name"
    if not file_path:
        return "missing_file_path"
    if not fs.exists(spark, file_path):
        return "missing_file"
    if extension(file_path) not in SUPPORTED_EXTENSIONS:
        return "unsupported_extension"
    return "ok"


def check_requests(spark: SparkSession, requests: list[tuple]) -> DataFrame:
    """``(request_no, outcome)`` for a list of ``(kind, table_name, file_path)``."""
    rows = [(i, check_request(spark, *r)) for i, r in enumerate(requests, start=1)]
    return spark.createDataFrame(rows, "request_no int, outcome string")
