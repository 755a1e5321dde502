"""Reading raw contact exports from a folder of many spreadsheet workbooks (``.xlsx``).

The files are listed and read by Spark (``binaryFile``), and each task parses its own
workbooks with the standard library (a workbook is a zip of XML parts), emitting the
named columns of the named sheets as text rows. Only those sheets are decompressed, only
those columns are kept, and rows leave the task in batches. One workbook is parsed by one
task; workbooks are independent, so the scan spreads over as many tasks as there are files.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import cache, lru_cache
from itertools import batched, islice
from xml.etree import ElementTree
from xml.sax.saxutils import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.runtime import ship_package

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
#: Number formats that every workbook knows without listing them, and that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: Parts of a number format that are shown as they are, and colours or conditions in brackets.
_LITERALS = re.compile(r'"[^"]*"|\\.|_.|\[[^\]]*\]')
ROWS = 10_000  # rows of a sheet that a task holds at a time
PIECE = 1 << 20  # characters of a sheet that are split into rows at a time

#: A cell as most programs write it: column, style, type, and its value or its only text.
_PLAIN_CELL = re.compile(
    r'(<c r="([A-Z]+)[0-9]+"(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?'
    r'(?:/>|>(?:<v>([^<]*)</v>|<is><t(?: xml:space="preserve")?>([^<]*)</t></is>)?</c>))')
_OTHER_REFERENCE = re.compile("&(?!(?:amp|lt|gt|quot|apos);)")
#: From the type, style and value of a cell to its text.
_CellText = Callable[[str, str | None, str | None], str | None]
_QUOTES = {"&quot;": '"', "&apos;": "'"}

#: The sheets and columns of a contact export.
EXPORT_SHEETS = ("Voice Export", "Email_Chat Export")
EXPORT_COLUMNS = ("Call_Date", "Channel", "Country", "Contacts")


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _sheet_parts(zf: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> part name inside the archive."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = {}
    for s in wb.findall("m:sheets/m:sheet", _NS):
        t = target[s.get(f"{{{_NS['r']}}}id")]
        out[s.get("name")] = t.lstrip("/") if t.startswith("/") else f"xl/{t}"
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """The cell styles, by number, that show a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for f in root.findall("m:numFmts/m:numFmt", _NS):
        if re.search("[ymdhs]", _LITERALS.sub("", f.get("formatCode", "")), re.IGNORECASE):
            dates.add(int(f.get("numFmtId")))
    styles = root.findall("m:cellXfs/m:xf", _NS)
    return {str(i) for i, style in enumerate(styles) if int(style.get("numFmtId", 0)) in dates}


@lru_cache(100_000)
def _day_text(days: float, since_1904: bool) -> str:
    """A serial day number as ``YYYY-MM-DD``, with the time if it has one."""
    # Day 60 of the 1900 system is a 29 February that never was.
    start = datetime(1904, 1, 1) if since_1904 else datetime(1899, 12, 30 if days >= 60 else 31)
    at = start + timedelta(seconds=round(days * 86400))
    return at.date().isoformat() if at.time() == datetime.min.time() else at.isoformat(" ")


def _cell_reader(zf: zipfile.ZipFile) -> _CellText:
    """A function from the type, style and value of a cell of this workbook to its text."""
    shared, date_styles = _shared_strings(zf), _date_styles(zf)
    settings = ElementTree.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    since_1904 = settings is not None and settings.get("date1904") in ("1", "true")

    def text(kind: str, style: str | None, value: str | None) -> str | None:
        if kind == "inlineStr":
            return value
        if not value:
            return None
        if kind == "s":
            return shared[int(value)]
        if kind == "n" and style in date_styles:
            return _day_text(float(value), since_1904)
        return value

    return text


def _parsed_rows(part: io.BufferedIOBase, text: _CellText) -> Iterator[dict[int, str | None]]:
    """Column number -> text for each row of a sheet. A cell without a reference follows the one before it."""
    row_tag, data_tag, text_tag = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "sheetData", "t"))
    data = None
    for event, element in ElementTree.iterparse(part, ("start", "end")):
        if event == "start" and element.tag == data_tag:
            data = element
        elif event == "end" and element.tag == row_tag:
            cells, at = {}, -1
            for c in element.findall("m:c", _NS):
                reference = _CELL_REF.match(c.get("r", ""))
                at = _column_index(reference.group(1)) if reference else at + 1
                kind = c.get("t", "n")
                inline = kind == "inlineStr"
                value = "".join(t.text or "" for t in c.iter(text_tag)) if inline else c.findtext("m:v", None, _NS)
                cells[at] = text(kind, c.get("s"), value)
            yield cells
            data.clear()


def _plain_rows(part: io.BufferedIOBase, text: _CellText) -> Iterator[dict[int, str | None] | None]:
    """Like ``_parsed_rows``, several times faster, up to the first row that takes an XML parser; None stands for that one."""
    sheet = io.TextIOWrapper(part, "utf-8", "replace", newline="")
    head, _, left = sheet.read(PIECE).partition("<sheetData>")
    if f' xmlns="{_NS["m"]}"' not in head or "<!" in head or re.search("encoding=.(?!utf-8)", head, re.IGNORECASE):
        yield None
        return
    while True:
        *rows, left = left.split("</row>")
        for row in rows:
            row = row.lstrip()
            cells, size = {}, row.find(">") + 1
            for cell, column, style, kind, value, inline in _PLAIN_CELL.findall(row):
                size += len(cell)
                value = inline if kind == "inlineStr" else value
                cells[_column_index(column)] = text(kind or "n", style, unescape(value, _QUOTES) if "&" in value else value)
            # Anything beside plain cells, and characters that a parser would change or refuse.
            if (size != len(row) or not row.startswith("<row") or "\r" in row or "\ufffd" in row
                    or "&" in row and _OTHER_REFERENCE.search(row)):
                yield None
                return
            yield cells
        if left.lstrip().startswith("</sheetData>"):
            return
        more = sheet.read(PIECE)
        if not more:
            yield None
            return
        left += more


def _sheet_rows(zf: zipfile.ZipFile, name: str, text: _CellText) -> Iterator[dict[int, str | None]]:
    """Column number -> text for each row of the sheet in part ``name``."""
    done = 0
    with zf.open(name) as part:
        for cells in _plain_rows(part, text):
            if cells is None:
                break
            yield cells
            done += 1
        else:
            return
    with zf.open(name) as part:
        yield from islice(_parsed_rows(part, text), done, None)


def read_workbook(data: bytes, sheets: Sequence[str], columns: Sequence[str]) -> Iterator[tuple[str, tuple]]:
    """``(sheet, values of columns)`` for the rows of ``sheets``, or of the first sheet if none is named.

    The first row of a sheet holds the headers; a header that is missing gives NULLs. Dates
    become ``YYYY-MM-DD`` text. Fails if the workbook holds none of ``sheets``.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        parts, text = _sheet_parts(zf), _cell_reader(zf)
        found = [s for s in sheets or list(parts)[:1] if s in parts]
        if not found:
            raise ValueError(f"none of the sheets {list(sheets)}")
        for sheet in found:
            rows = _sheet_rows(zf, parts[sheet], text)
            where = {(name or "").strip(): i for i, name in next(rows, {}).items()}
            picks = [where.get(c) for c in columns]
            for cells in rows:
                yield sheet, tuple([cells.get(i) for i in picks])


def scan_workbooks(
    spark: SparkSession, path: str, sheets: Sequence[str], columns: Sequence[str], pattern: str = "*.xlsx"
) -> DataFrame:
    """Rows ``file, sheet, <columns>`` from the named sheets of every workbook under ``path``.

    Without ``sheets`` the first sheet of each workbook is read. A workbook holding none of
    ``sheets`` fails the job: a raw export must carry at least one of them. Sheets that are
    absent from a workbook that has another are skipped.
    """
    sheets, columns = list(sheets), list(columns)
    schema = "file string, sheet string, " + ", ".join(f"`{c}` string" for c in columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file, content in zip(pdf["path"], pdf["content"]):
                try:
                    for rows in batched(read_workbook(bytes(content), sheets, columns), ROWS):
                        yield pd.DataFrame([(file, sheet, *values) for sheet, values in rows],
                                           columns=["file", "sheet", *columns], dtype=object)
                except ValueError as e:
                    raise ValueError(f"{file} cannot be read: {e}") from e

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select("path", "content").mapInPandas(parse, schema)


def scan_exports(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed rows of every contact export under ``path``, all columns as text."""
    rows = scan_workbooks(spark, path, EXPORT_SHEETS, EXPORT_COLUMNS)
    return rows.select(*[F.col(c).alias(c.lower()) for c in EXPORT_COLUMNS])
