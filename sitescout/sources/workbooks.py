"""Spreadsheet workbooks: first sheet of each ``.xlsx`` file, first row as header.

Files are read with the binary-file source and decoded on the executors
(``mapInArrow``; an ``.xlsx`` file is a zip of XML parts, read with the
standard library). The XML is parsed as a stream and rows leave in columnar
batches, so a long sheet takes little more memory than its values. One pass
finds the header names of all files; a second puts each row under them, so
workbooks with different or reordered headers stack by name without a
shuffle. Every value is text, as landed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Decoding runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS = [("source_file", "string"), ("row_no", "int"), ("col_no", "int"), ("value", "string")]
#: Rows or cells that leave a task in one batch.
BATCH = 5000
_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def _col_index(ref: str) -> int:
    """1-based column number of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def _first_sheet_path(zf) -> str:
    import xml.etree.ElementTree as ET

    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_NS}t"))


def _elements(part, tag: str):
    """Each element of the tag in an XML stream, dropped after use, so only one is in memory."""
    import xml.etree.ElementTree as ET

    above = []
    for event, node in ET.iterparse(part, ("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == tag:
            yield node
            above[-1].clear()


class _Strings:
    """The shared strings of a workbook, in one buffer."""

    def __init__(self, texts):
        from array import array

        self.buffer, self.ends = bytearray(), array("q", [0])
        for text in texts:
            self.buffer += text.encode()
            self.ends.append(len(self.buffer))

    def __getitem__(self, k: int) -> str:
        return self.buffer[self.ends[k]:self.ends[k + 1]].decode()


def workbook_cells(name: str, content: bytes):
    """(row, column, text) of every non-empty cell of the first sheet."""
    import io
    import zipfile

    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _Strings(())
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as part:
                shared = _Strings(_text(si) for si in _elements(part, f"{_NS}si"))
        with zf.open(_first_sheet_path(zf)) as part:
            for r_i, row in enumerate(_elements(part, f"{_NS}row"), start=1):
                r = int(row.get("r") or r_i)
                for c_i, cell in enumerate(row.iter(f"{_NS}c"), start=1):
                    ref = cell.get("r")
                    c = _col_index(ref) if ref else c_i
                    kind = cell.get("t")
                    v = cell.find(f"{_NS}v")
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        value = _text(cell)
                    elif kind == "b" and v is not None:
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text if v is not None else None
                    if value is not None and value != "":
                        yield r, c, value


def workbook_rows(name: str, content: bytes):
    """(row, {header: text}) of the first sheet, the header row first with {header: header}.

    Header text is stripped of spaces; the first of several equal headers counts.
    """
    from itertools import groupby
    from operator import itemgetter

    headers: dict[int, str] = {}
    for r, cells in groupby(workbook_cells(name, content), itemgetter(0)):
        if r == 1:
            seen: dict[str, int] = {}
            for _, c, text in sorted(cells):
                if text.strip(" "):
                    seen.setdefault(text.strip(" "), c)
            headers = {c: text for text, c in seen.items()}
            yield r, {text: text for text in seen}
            continue
        row: dict[str, str] = {}
        for _, c, text in cells:
            if c in headers:
                row.setdefault(headers[c], text)
        if row:
            yield r, row


def _decode(records, columns: list[tuple[str, str]]):
    """A ``mapInArrow`` function: the tuples that ``records(path, content)`` yields, as ``columns`` (name, type).

    A workbook's batches leave once it is read to its end: an unreadable one is skipped, like an empty one.
    """

    def run(batches):
        from itertools import islice

        import pyarrow as pa

        wanted = pa.schema([(name, pa.int32() if kind == "int" else pa.string()) for name, kind in columns])
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, done = records(path.as_py(), content.as_py()), []
                try:
                    while part := list(islice(rows, BATCH)):
                        done.append(pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*part), wanted.types)], schema=wanted))
                except Exception:
                    continue
                yield from done

    return run


def _schema(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, T.IntegerType() if kind == "int" else T.StringType()) for name, kind in columns])


def _files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


def scan_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Long cells of the first sheet of every workbook under ``path``."""

    def cells(file, content):
        return ((file, *cell) for cell in workbook_cells(file, content))

    return _files(spark, path, glob).mapInArrow(_decode(cells, CELLS), _schema(CELLS))


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """One table of all workbooks: ``source_file``, ``row_no`` and one text column per header.

    Header text is stripped; cells under an empty header are dropped, and a
    header repeated within one file keeps its first column. Data rows with no
    value at all do not appear.
    """

    def headers(file, content):
        # Reads on to the end, since a workbook that breaks off later has no headers either.
        return ((text,) for r, row in workbook_rows(file, content) if r == 1 for text in row)

    files = _files(spark, path, glob)
    names = sorted(r[0] for r in files.mapInArrow(_decode(headers, [("header", "string")]), "header string").distinct().collect())

    def rows(file, content):
        return ((file, r, *map(row.get, names)) for r, row in workbook_rows(file, content) if r > 1)

    columns = [("source_file", "string"), ("row_no", "int"), *[(n, "string") for n in names]]
    return files.mapInArrow(_decode(rows, columns), _schema(columns))
