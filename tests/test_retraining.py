"""Edits persist into later runs, past forecasts see only their past, and workbooks read as tables do."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from queuecast.plans import queries
from queuecast.plans.run import ForecastRun
from queuecast.sources import InputTables
from queuecast.sources.calendar import parse_event_calendar
from queuecast.sources.logs import EditLogs
from queuecast.sources import workbooks
from queuecast.sources.workbooks import read_workbook
from queuecast.streaming.store import VersionedTable

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def rows_of(df):
    return sorted(map(tuple, df.collect()))


DAY = dt.date(2026, 1, 5)
ENTRY = "entry_id long, entry_date date, segment string, contacts double, orders double"


def test_logs_keep_edits(spark, tmp_path):
    """Made-up entries: the upload comes last, and the larger of its two values counts."""
    logs = EditLogs(spark, str(tmp_path / "logs"))
    keyed = spark.createDataFrame([(8, DAY, "US-PH-EN", 6.0, None), (7, DAY, " US-PH-EN ", 5.0, 2.0)], ENTRY)
    for _ in range(2):  # repeated under its id, an edit adds nothing
        with logs.edit("keyed") as draft:
            draft.key_actuals(keyed)
    with logs.edit() as draft:
        draft.upload_actuals(spark.createDataFrame(
            [(DAY, "US-PH-EN", 9.0), (DAY, "US-PH-EN", 4.0)], "date date, segment string, contacts double"))
    stored = EditLogs(spark, str(tmp_path / "logs"))
    entries = stored.tables()["actual_entries"].orderBy("entry_id").collect()
    assert [(r.segment, r.contacts) for r in entries] == [("US-PH-EN", v) for v in (5.0, 6.0, 4.0, 9.0)]
    assert [r.orders for r in stored.tables()["order_log"].collect()] == [2.0]
    assert [r.edit for r in stored.journal().collect()] == ["keyed"]


@pytest.mark.parametrize("failing", ["actual_entries", "order_log", "manifest"])
def test_an_edit_that_fails_midway_changes_no_log(spark, tmp_path, monkeypatch, failing):
    logs = EditLogs(spark, str(tmp_path / "logs"))
    entry = lambda i: spark.createDataFrame([(i, DAY, "US-PH-EN", 5.0, float(i))], ENTRY)
    with logs.edit("first") as draft:
        draft.key_actuals(entry(1))
    write = VersionedTable.write

    def broken(table, df, version):
        if table.path.endswith(failing):
            raise OSError("no space")
        return write(table, df, version)

    monkeypatch.setattr(VersionedTable, "write", broken)
    with pytest.raises(OSError), logs.edit("second") as draft:
        draft.key_actuals(entry(2))
    monkeypatch.undo()
    state = lambda: [sorted(r[0] for r in logs.tables()[n].select(c).collect()) for n, c in (("actual_entries", "entry_id"), ("order_log", "orders"))]
    assert state() == [[1], [1.0]]
    with logs.edit("second") as draft:
        draft.key_actuals(entry(2))
    assert state() == [[1, 2], [1.0, 2.0]]


def test_edit_jobs_reach_the_next_run(spark, small_dir, tmp_path):
    """Every job edits the same stored logs; run again, the appending ones add nothing."""
    given, logs = InputTables(spark, small_dir), EditLogs(spark, str(tmp_path / "logs"))
    with logs.edit() as draft:
        for name in ("order_log", "event_calendar"):
            draft.replace(name, given.table(name))
    sizes = lambda: {name: table.count() for name, table in logs.tables().items()}
    queries.append_inputs(spark, small_dir, logs)
    queries.import_upload(spark, small_dir, logs)
    removed = sum(r.removed for r in queries.delete_events(spark, small_dir, logs=logs).collect())
    once = sizes()
    queries.append_inputs(spark, small_dir, logs)
    queries.import_upload(spark, small_dir, logs)
    assert sizes() == once and removed > 0
    assert once["actual_entries"] > given.actual_entries.count() and once["order_log"] > given.order_log.count()
    before = ForecastRun(spark, small_dir).forecast
    after = ForecastRun(spark, small_dir, inputs=InputTables(spark, small_dir, logs.tables())).forecast
    assert not after.exceptAll(before).isEmpty()


def test_date_cells_and_cells_without_reference():
    # A made-up workbook: a true date, a date with an hour, and cells that only follow each other.
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as zf:
        relation = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{relation}"><sheets><sheet name="A" r:id="x"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="x" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
                    '<numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/>'
                    '<xf numFmtId="165"/></cellXfs></styleSheet>')
        header = "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in ("day", "n"))
        rows = '<row><c s="1"><v>46027</v></c><c s="2"><v>3</v></c></row><row><c s="1"><v>46027.5</v></c></row><row><c r="B4"><v>4</v></c></row>'
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row>{header}</row>{rows}</sheetData></worksheet>')
    got = [values for _, values in read_workbook(book.getvalue(), [], ["day", "n"])]
    assert got == [("2026-01-05", "3"), ("2026-01-05 12:00:00", None), (None, "4")]


def _made_up_book(rows: str) -> bytes:
    """A made-up workbook of one sheet, whose first row says "a" and "b"."""
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as zf:
        relation = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{relation}"><sheets><sheet name="A" r:id="x"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="x" Target="worksheets/sheet1.xml"/></Relationships>')
        head = '<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c><c r="B1" t="inlineStr"><is><t>b</t></is></c></row>'
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{head}{rows}</sheetData></worksheet>')
    return book.getvalue()


PLAIN = '<row r="2" spans="1:2"><c r="A2" t="inlineStr"><is><t xml:space="preserve"> x &amp;lt; &quot;ü&quot; </t></is></c><c r="B2"><v>7</v></c></row>\n'


def test_plain_rows_need_no_xml_parser(monkeypatch):
    def parse(*_):
        raise AssertionError("parsed")

    monkeypatch.setattr(workbooks, "PIECE", 150)
    monkeypatch.setattr(workbooks.ElementTree, "iterparse", parse)
    got = [values for _, values in read_workbook(_made_up_book(PLAIN * 3 + '<row r="5"><c r="B5" s="1"/></row>'), [], ["b", "a"])]
    assert got == [("7", ' x &lt; "ü" ')] * 3 + [(None, None)]


@pytest.mark.parametrize("odd, want", [
    ('<row r="3"/>', [(None, None)]),
    ('<!-- <row r="3"><c r="A3"><v>1</v></c></row> -->', []),
    ('<!-- </sheetData> -->', []),
    ('<row r="3"><c r="A3" t="inlineStr"><is><r><t>x</t></r><r><t>y</t></r></is></c></row>', [("xy", None)]),
    ('<row r="3"><c r="A3" t="inlineStr"><is><t>x&#10;y</t></is></c></row>', [("x\ny", None)]),
    ('<row r="3"><c r="A3" t="inlineStr"><is><t>x\r\ny</t></is></c></row>', [("x\ny", None)]),
    ('<row r="3"><c r="A3" t="inlineStr"><is><t><![CDATA[</row>]]></t></is></c></row>', [("</row>", None)]),
    ('<row r="3"><c r="B3"><f>1+1</f><v>2</v></c></row>', [(None, "2")]),
])
def test_rows_after_an_odd_one_come_once(monkeypatch, odd, want):
    plain = (' x &lt; "ü" ', "7")
    for piece in (150, 1 << 20):
        monkeypatch.setattr(workbooks, "PIECE", piece)
        got = [values for _, values in read_workbook(_made_up_book(PLAIN * 2 + odd + PLAIN), [], ["a", "b"])]
        assert got == [plain, plain, *want, plain]
