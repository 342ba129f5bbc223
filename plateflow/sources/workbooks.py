"""Bulk ingest of plate workbooks (``.xlsx``) into one cell table.

A lab folder holds many small workbooks, each with a ``Layout`` sheet and one sheet per read
(``OD``, or ``TOP`` and ``BOTTOM``). :func:`read_workbooks` lists the folder with Spark's
``binaryFile`` source, skips editor lock files (a ``~`` in the name), and parses every
workbook inside the tasks that read it (:func:`parse_workbooks`): one file is one row, so
the work spreads over the cluster by file. The result is the cell table

    ``path string, sheet string, row_idx int, col_idx int, text string``

with 1-based row and column numbers, one row per non-empty cell. Sheets and grids are then
plain DataFrame work: :func:`sheet_rows`, :func:`cell_value`, :func:`grid`.

An ``.xlsx`` file is a zip of XML parts; cells hold a number, a shared string, an inline
string, a formula's cached text or a boolean. Only that cell content is read (no styles or
formulas).
"""

from __future__ import annotations

import functools
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from plateflow.functions.files import is_lock_file

CELL_SCHEMA = StructType([StructField("path", StringType()), StructField("sheet", StringType()),
                          StructField("row_idx", IntegerType()),
                          StructField("col_idx", IntegerType()),
                          StructField("text", StringType())])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d+)$")
# Cells that a task holds at once, but for those of one workbook.
_CELLS_AT_ONCE = 20_000
_CELL_TYPES = {"path": pa.string(), "sheet": pa.string(), "row_idx": pa.int32(), "col_idx": pa.int32(),
               "text": pa.string()}


@functools.cache
def column_number(letters: str) -> int:
    """``A`` is 1, ``Z`` 26, ``AA`` 27."""
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _text(node) -> str:
    """All text below a node (rich text runs joined), without phonetic hints."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall(f"{_MAIN}si")]


def _sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part name)`` in workbook order."""
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall(f"{_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        t = target.get(s.get(f"{_REL}id"), "")
        part = t.lstrip("/") if t.startswith("/") else "xl/" + t
        out.append((s.get("name"), part))
    return out


def workbook_cells(path: str, content: bytes,
                   sheets: Sequence[str] | None = None) -> Iterator[tuple]:
    """The non-empty cells of one workbook as ``(path, sheet, row, col, text)``."""
    book = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(book)
    for name, part in _sheet_parts(book):
        if sheets is not None and name not in sheets:
            continue
        root = ElementTree.fromstring(book.read(part))
        for r_pos, row in enumerate(root.iter(f"{_MAIN}row"), start=1):
            r_idx = int(row.get("r", r_pos))
            for c_pos, cell in enumerate(row.findall(f"{_MAIN}c"), start=1):
                m = _REF.match(cell.get("r", ""))
                col = column_number(m.group(1)) if m else c_pos
                kind = cell.get("t", "n")
                v = cell.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    node = cell.find(f"{_MAIN}is")
                    text = _text(node) if node is not None else None
                elif v is None or v.text is None:
                    text = None
                elif kind == "s":
                    text = strings[int(v.text)]
                elif kind == "b":
                    text = "TRUE" if v.text == "1" else "FALSE"
                else:
                    text = v.text
                if text is not None and text != "":
                    yield path, name, r_idx, col, text


def parse_workbooks(files: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """Cell table of workbook files given as ``path, content`` rows (the ``binaryFile``
    schema). Each task parses the files it holds; ``sheets`` limits the sheets read."""
    wanted = None if sheets is None else list(sheets)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                cells += workbook_cells(path.as_py(), content.as_py(), wanted)
                if len(cells) >= _CELLS_AT_ONCE:
                    yield _cell_batch(cells)
                    cells = []
        if cells:
            yield _cell_batch(cells)

    return files.select("path", "content").mapInArrow(parse, CELL_SCHEMA)


def _cell_batch(cells: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*cells), _CELL_TYPES.values())],
                                      list(_CELL_TYPES))


def ingest_workbooks(files: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """The cell table of every file whose name has no ``~`` (editor lock files hold no data
    and are not workbooks)."""
    return parse_workbooks(files.where(~is_lock_file(F.col("path"))), sheets)


def read_workbooks(spark: SparkSession, folder: str, sheets: Sequence[str] | None = None,
                   pattern: str = "*.xlsx", recursive: bool = False) -> DataFrame:
    """Every workbook of ``folder`` whose file name has no ``~``, as one cell table.

    Files named with ``_`` or ``.`` first are hidden from Spark's file listing.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", str(recursive).lower()).load(folder))
    return ingest_workbooks(files, sheets)


def sheet_rows(cells: DataFrame, sheet: str, skip: int = 0) -> DataFrame:
    """The cells of one sheet below its first ``skip`` rows, rows renumbered from 1."""
    return (cells.where((F.col("sheet") == sheet) & (F.col("row_idx") > skip))
            .withColumn("row_idx", F.col("row_idx") - skip))


def cell_value(cells: DataFrame, sheet: str, ref: str) -> DataFrame:
    """One value per workbook: the text of cell ``ref`` (such as ``G37``) of ``sheet``."""
    m = _REF.match(ref)
    if not m:
        raise ValueError(f"not a cell reference: {ref}")
    return (cells.where((F.col("sheet") == sheet) & (F.col("row_idx") == int(m.group(2)))
                        & (F.col("col_idx") == column_number(m.group(1))))
            .select("path", F.col("text").alias("value")))


def _number(text: Column) -> Column:
    from plateflow.functions.numbers import parse_decimal
    return parse_decimal(F.trim(text))


def grid(cells: DataFrame, sheet: str, skip: int = 0, numeric: bool = False,
         width: int = 12) -> DataFrame:
    """A plate grid sheet as ``path, row, c1..c<width>``: the first remaining row is the
    header, the first column holds the row letter. ``numeric`` reads cells as numbers (text
    that is not a number becomes NULL)."""
    rows = sheet_rows(cells, sheet, skip)
    header = rows.groupBy("path").agg(F.min("row_idx").alias("header"))
    body = rows.join(header, "path").where(F.col("row_idx") > F.col("header"))
    value = _number(F.col("text")) if numeric else F.col("text")
    wide = (body.groupBy("path", "row_idx")
            .agg(F.max(F.when(F.col("col_idx") == 1, F.col("text"))).alias("row"),
                 *[F.max(F.when(F.col("col_idx") == j + 1, value)).alias(f"c{j}")
                   for j in range(1, width + 1)]))
    return wide.where(F.col("row").isNotNull()).drop("row_idx")


def reading_grids(cells: DataFrame, reads: Sequence[str]) -> DataFrame:
    """The reader grid sheets named in ``reads`` as ``path, read, row, c1..c12`` numbers."""
    out = None
    for read in reads:
        g = grid(cells, read, numeric=True).select("path", F.lit(read).alias("read"), "*")
        g = g.select("path", "read", "row", *[f"c{j}" for j in range(1, 13)])
        out = g if out is None else out.unionByName(g)
    return out


def analysis_rows(cells: DataFrame, sheet: str = "Analysis", skip: int = 37,
                  role_col: int = 2, well_col: int = 3, conc_col: int = 7) -> DataFrame:
    """A single-analyte export sheet as ``path, line, role, well, conc``.

    The first ``skip`` rows are the sheet's preamble (the sample dilution sits in it); the next
    row is the header, and every later row is one exported well, ``line`` counting from 1.
    """
    rows = sheet_rows(cells, sheet, skip)
    header = rows.groupBy("path").agg(F.min("row_idx").alias("header"))
    body = rows.join(header, "path").where(F.col("row_idx") > F.col("header"))

    def pick(col: int) -> Column:
        return F.max(F.when(F.col("col_idx") == col, F.col("text")))

    return (body.groupBy("path", "row_idx", "header")
            .agg(pick(role_col).alias("role"), pick(well_col).alias("well"),
                 pick(conc_col).alias("conc"))
            .select("path", (F.col("row_idx") - F.col("header")).cast("int").alias("line"),
                    "role", "well", "conc"))


def sample_dilution(cells: DataFrame, sheet: str = "Analysis", ref: str = "G37") -> DataFrame:
    """The sample dilution factor of every workbook that has it: ``path, sample_dilution``."""
    return cell_value(cells, sheet, ref).select("path", _number(F.col("value"))
                                                .alias("sample_dilution"))


READ_SHEETS = ("OD", "TOP", "BOTTOM")


def workbook_tables(files: DataFrame, start_conc: float | None = None,
                    standard_dilution: float | None = None,
                    layout_skip: int = 0) -> dict[str, DataFrame]:
    """The assay tables of a folder of single-analyte and DNA workbooks.

    ``files`` has the ``binaryFile`` columns ``path, modificationTime, content``. Each
    workbook becomes one plate keyed by ``plate_id = xxhash64(path)``: ``singleplex`` when it
    has an ``OD`` sheet, ``dna`` when it has ``TOP`` or ``BOTTOM``. The run and load times are
    the file's modification time; the dilution series settings are the lab's parameters, as
    the workbooks do not hold them; the sample dilution is cell G37 of ``Analysis``. Returns
    ``assay_plates``, ``plate_layouts``, ``plate_reads`` and ``analysis_results`` DataFrames
    with the columns the jobs read.
    """
    cells = ingest_workbooks(files, ["Layout", "Analysis", *READ_SHEETS])
    key = F.xxhash64(F.col("path")).alias("plate_id")
    sheets = cells.groupBy("path").agg(F.collect_set("sheet").alias("sheets"))
    has = lambda s: F.array_contains(F.col("sheets"), s)
    kind = (F.when(has("OD"), F.lit("singleplex"))
            .when(has("TOP") | has("BOTTOM"), F.lit("dna")))
    listing = files.where(~is_lock_file(F.col("path"))).select(
        "path", F.col("modificationTime").alias("run_at"))
    plates = (sheets.join(listing, "path", "inner")
              .join(sample_dilution(cells), "path", "left")
              .select(key, F.col("path").alias("file_path"), kind.alias("assay"),
                      F.lit(None).cast("string").alias("panel"), "run_at",
                      F.lit(start_conc).cast("double").alias("start_conc"),
                      F.lit(standard_dilution).cast("double").alias("standard_dilution"),
                      "sample_dilution")
              .where(F.col("assay").isNotNull()))
    layouts = grid(cells, "Layout", layout_skip).select(key, "row",
                                                        *[f"c{j}" for j in range(1, 13)])
    reads = (reading_grids(cells, READ_SHEETS).join(listing, "path", "inner")
             .select(key, "read", "row", *[f"c{j}" for j in range(1, 13)],
                     F.col("run_at").alias("read_at"), F.col("run_at").alias("loaded_at")))
    results = analysis_rows(cells).select(key, "line", "role", "well", "conc")
    return {"assay_plates": plates, "plate_layouts": layouts, "plate_reads": reads,
            "analysis_results": results}


def write_workbook_tables(files: DataFrame, out_dir: str, **settings) -> str:
    """Write :func:`workbook_tables` as a folder of tables every job can read; returns it."""
    for name, df in workbook_tables(files, **settings).items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
    return out_dir


def folder_to_tables(spark: SparkSession, folder: str, out_dir: str, pattern: str = "*.xlsx",
                     recursive: bool = False, **settings) -> str:
    """The directory job's first step: every workbook of ``folder`` (lock files skipped) into
    a folder of assay tables at ``out_dir``, on which every job runs."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", str(recursive).lower()).load(folder))
    return write_workbook_tables(files, out_dir, **settings)
