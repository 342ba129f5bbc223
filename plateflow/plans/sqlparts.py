"""Shared pieces of the DuckDB reference SQL that states what the jobs return.

Each job module keeps, next to its code, one SQL statement per query over the assay tables
registered as views under their own names. Tests run both and compare the rows. The pieces
below are the common table expressions and scalar expressions those statements share; they
are written from the data rules, not from the Spark code, so that the two can disagree.
"""

from __future__ import annotations

GRID = ", ".join(f"c{j}" for j in range(1, 13))

# A plain or scientific decimal with optional sign: 12.53, 4.9E+02, -5.2, .5
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Censored text after trimming: a mark, optional spaces, then a decimal.
CENSORED_RE = r"^([<>])\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"


def is_nan(x: str) -> str:
    """NaN test that does not rely on isnan, which DuckDB may fold away using file statistics."""
    return f"(NOT isfinite({x}) AND NOT isinf({x}))"


def decimal(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{DECIMAL_RE}') THEN TRY_CAST({text} AS DOUBLE) END"


def whole_int(number: str) -> str:
    return (f"CASE WHEN ({number}) = floor({number}) AND ({number}) BETWEEN -2147483648 "
            f"AND 2147483647 THEN CAST({number} AS INTEGER) END")


def group(text: str, pattern: str, idx: int = 1) -> str:
    """Capture group of the first match; NULL without a match."""
    return (f"CASE WHEN regexp_matches({text}, '{pattern}') "
            f"THEN regexp_extract({text}, '{pattern}', {idx}) END")


def pos(row: str, col: str) -> str:
    return (f"CASE WHEN upper({row}) IN ('A','B','C','D','E','F','G','H') "
            f"THEN CAST((ascii(upper({row})) - 65) * 12 + {col} - 1 AS INTEGER) END")


def dilution_number(conc: str) -> str:
    return f"CASE WHEN {conc} = '-' THEN 0.0 ELSE {decimal(conc)} END"


def number_text(value: str) -> str:
    return (f"CASE WHEN {value} IS NOT NULL THEN regexp_replace(regexp_replace(printf('%.15g', "
            f"{value}), '(\\.[0-9]*[1-9])0+(e|$)', '\\1\\2'), '\\.0+(e|$)', '\\1') END")


# Patient grammars (see the label functions): bare, optional prefix, Pt prefix.
def patient_bare(label: str) -> str:
    return whole_int(decimal(group(label, r"(?s)^(.*)[tT][0-9]")))


def patient_optional(clean: str) -> str:
    return whole_int(decimal(group(clean, r"(?s)^[()PtT#?]*([^()PtT#?].*)[tT][0-9]")))


def patient_pt(label: str) -> str:
    return whole_int(decimal(group(label, r"(?s)Pt(.+)[tT][0-9]")))


def first_visit(label: str) -> str:
    return f"upper(nullif(regexp_extract({label}, '[tT][0-9]'), ''))"


def end_visit(label: str) -> str:
    return f"upper(nullif(regexp_extract({label}, '[tT][0-9]$'), ''))"


def location_well(location: str) -> str:
    return group(location, r"(?s)\([0-9]+,(.+)\)")


def file_name(path: str) -> str:
    return f"regexp_extract({path}, '([^/]*)$', 1)"


COL_LIST = "[" + ", ".join(str(j) for j in range(1, 13)) + "]"
GRID_LIST = "[" + GRID + "]"

LAYOUT_CELLS = f"""
lay_cells AS (
  SELECT plate_id, "row" AS row_label, unnest({COL_LIST}) AS col, unnest({GRID_LIST}) AS label
  FROM (SELECT DISTINCT * FROM plate_layouts))"""

READ_CELLS = f"""
read_cells AS (
  SELECT plate_id, "read", "row", read_at, loaded_at, col,
         CASE WHEN {is_nan('v')} THEN NULL ELSE v END AS od
  FROM (SELECT plate_id, "read", "row", read_at, loaded_at, unnest({COL_LIST}) AS col,
               unnest({GRID_LIST}) AS v
        FROM (SELECT DISTINCT * FROM plate_reads)))"""

# Every reading with the layout label of its well (NULL where the layout lacks the well).
WELLS = f"""{LAYOUT_CELLS},{READ_CELLS},
wells AS (
  SELECT r.plate_id, r."read", {pos('r."row"', 'r.col')} AS pos, upper(r."row") || r.col AS well,
         l.label AS sample, r.od
  FROM read_cells r LEFT JOIN lay_cells l
    ON l.plate_id = r.plate_id AND upper(l.row_label) = upper(r."row") AND l.col = r.col)"""

# Blank-corrected wells per plate and read, blank wells dropped.
CORRECTED = f"""{WELLS},
blanks AS (
  SELECT plate_id, "read", count(*) AS n_blanks,
         CASE WHEN count(od) = count(*) THEN avg(od) END AS blank
  FROM wells WHERE contains(sample, 'BLANK') GROUP BY plate_id, "read"),
corrected AS (
  SELECT w.plate_id, w."read", w.pos, w.well, w.sample, w.od - b.blank AS od
  FROM wells w LEFT JOIN blanks b ON b.plate_id = w.plate_id AND b."read" = w."read"
  WHERE NOT coalesce(contains(w.sample, 'BLANK'), false))"""

# Singleplex OD wells, blank-corrected, split into averaged series standards and unknowns.
SERIES = f"""{CORRECTED},
sp AS (
  SELECT c.* FROM corrected c JOIN assay_plates p ON p.plate_id = c.plate_id
  WHERE p.assay = 'singleplex' AND c."read" = 'OD'),
stds AS (
  SELECT s.plate_id, min(s.sample) AS sample, CAST(substr(s.sample, 2) AS INTEGER) AS level,
         string_agg(s.well, ' & ' ORDER BY s.pos) AS wells,
         CASE WHEN count(s.od) = count(*) THEN avg(s.od) END AS od,
         count(*) AS n
  FROM sp s WHERE regexp_full_match(s.sample, '^S[0-9]+$')
  GROUP BY s.plate_id, CAST(substr(s.sample, 2) AS INTEGER)),
standards AS (
  SELECT s.*, p.start_conc / pow(p.standard_dilution, s.level - 1) AS conc
  FROM stds s JOIN assay_plates p ON p.plate_id = s.plate_id),
unknowns AS (
  SELECT plate_id, pos, well, sample, od FROM sp
  WHERE NOT coalesce(regexp_full_match(sample, '^S[0-9]+$'), false))"""

# Labelled-standard calibration per plate and read: standards, unknowns and the fitted line.
LABELLED = f"""{WELLS},
lstd AS (
  SELECT plate_id, "read", pos, sample, od,
         nullif(regexp_extract(sample, '[Ss]tandard [0-9]+'), '') AS standard,
         TRY_CAST(nullif(regexp_extract(regexp_extract(sample, '\\[(.*?)\\]', 1),
                                        '^([0-9]+(\\.[0-9]*)?)', 1), '') AS DOUBLE) AS concentration
  FROM wells WHERE regexp_matches(sample, '[Ss]tandard')),
lfit_in AS (
  SELECT * FROM lstd WHERE concentration IS NOT NULL AND od IS NOT NULL),
lfit AS (
  SELECT plate_id, "read",
         CASE WHEN count(DISTINCT od) >= 2 THEN regr_slope(concentration, od) END AS slope,
         CASE WHEN count(DISTINCT od) >= 2 THEN regr_intercept(concentration, od) END AS intercept,
         count(*) AS n
  FROM lfit_in GROUP BY plate_id, "read"),
lunk AS (
  SELECT plate_id, "read", pos, sample, od FROM wells
  WHERE NOT coalesce(regexp_matches(sample, '[Ss]tandard'), false)),
lpred AS (
  SELECT u.*, f.intercept + f.slope * u.od AS concentration
  FROM lunk u LEFT JOIN lfit f ON f.plate_id = u.plate_id AND f."read" = u."read")"""

# Layout wells as the single-analyte reports read them: spaces removed, NULL labels dropped.
SP_PARTS = f"""
sp_lay AS (
  SELECT plate_id, upper(row_label) || col AS well, {pos('row_label', 'col')} AS pos,
         replace(label, ' ', '') AS label
  FROM lay_cells WHERE label IS NOT NULL)"""

# Multiplex results with the well of their location joined to layout labels (full join).
MX_PARTS = f"""
mx_lay AS (
  SELECT plate_id, row_label || col AS well, label FROM lay_cells WHERE label IS NOT NULL),
mx AS (
  SELECT *, {location_well('location')} AS well FROM (SELECT DISTINCT * FROM multiplex_results)),
mx_unknown AS (
  SELECT * FROM mx WHERE contains(sample, 'Unknown') AND well IS NOT NULL)"""
SP_LAYOUT = f"{LAYOUT_CELLS},{SP_PARTS}"
MX_JOINED = f"{LAYOUT_CELLS},{MX_PARTS}"

# Workbooks of the directory jobs: lock files (a ~ in the file name) skipped.
BOOKS = f"""
books AS (
  SELECT *, {file_name('file_path')} AS file_name,
         CASE WHEN contains(file_path, 'GT#') THEN 106 ELSE 210 END AS roster_size,
         CASE WHEN strpos({file_name('file_path')}, '.xlsx') > 0
              THEN substr({file_name('file_path')}, 1, strpos({file_name('file_path')}, '.xlsx') - 1)
                   || '.csv' || substr({file_name('file_path')},
                                       strpos({file_name('file_path')}, '.xlsx') + 5)
              ELSE {file_name('file_path')} END AS output_name
  FROM assay_plates WHERE NOT contains({file_name('file_path')}, '~'))"""


def visit_lists(value: str, order: str) -> str:
    """Cells t1..t4: the non-null values of each visit, ordered, joined by ', '."""
    return ",\n".join(
        f"string_agg({value}, ', ' ORDER BY {order}) FILTER (WHERE visit = 'T{k}' "
        f"AND {value} IS NOT NULL) AS t{k}" for k in range(1, 5))


def multiplex_report(books: str, analytes: str, patient: str, visit: str,
                     padded: str = "SELECT DISTINCT plate_id, analyte FROM r_rows",
                     order: str = "location, value") -> str:
    """CTEs ending in ``report``: roster-padded visit cells per plate, analyte and patient.

    ``patient`` and ``visit`` are SQL expressions over the layout ``label``.
    ``books`` lists the plates with ``roster_size``; ``analytes`` (plate_id, analyte) the
    analytes a plate reports and a layout-only well counts for; ``padded`` those that get rows
    for the whole roster; ``order`` sorts the values of a cell.
    """
    return f"""{MX_JOINED},{BOOKS},
r_books AS ({books}),
r_analytes AS ({analytes}),
r_lay AS (SELECT l.* FROM mx_lay l WHERE l.plate_id IN (SELECT plate_id FROM r_books)),
r_res AS (
  SELECT u.plate_id, u.well, u.location, u.analyte, u.value FROM mx_unknown u
  JOIN r_analytes a ON a.plate_id = u.plate_id AND a.analyte = u.analyte
  WHERE u.plate_id IN (SELECT plate_id FROM r_books)),
r_join AS (
  SELECT coalesce(r.plate_id, l.plate_id) AS plate_id, r.location, r.well, r.analyte, r.value, l.label
  FROM r_res r FULL JOIN r_lay l ON l.plate_id = r.plate_id AND l.well = r.well),
r_rows AS (
  SELECT plate_id, location, well, analyte, value, label FROM r_join WHERE analyte IS NOT NULL
  UNION ALL
  SELECT j.plate_id, j.location, j.well, a.analyte, j.value, j.label
  FROM r_join j JOIN r_analytes a ON a.plate_id = j.plate_id WHERE j.analyte IS NULL),
r_parsed AS (SELECT *, {patient} AS patient, {visit} AS visit FROM r_rows),
r_cells AS (
  SELECT plate_id, analyte, patient, count(*) AS joined,
         {visit_lists('value', order)}
  FROM r_parsed GROUP BY plate_id, analyte, patient),
r_expected AS (
  SELECT b.plate_id, a.analyte, CAST(k AS INTEGER) AS patient
  FROM r_books b JOIN ({padded}) a ON a.plate_id = b.plate_id,
       range(1, 211) t(k)
  WHERE k <= b.roster_size),
report AS (
  SELECT coalesce(e.plate_id, c.plate_id) AS plate_id, coalesce(e.analyte, c.analyte) AS analyte,
         coalesce(e.patient, c.patient) AS patient,
         CASE WHEN c.joined > 0 THEN c.analyte END AS name, c.t1, c.t2, c.t3, c.t4
  FROM r_expected e FULL JOIN r_cells c
    ON c.plate_id = e.plate_id AND c.analyte = e.analyte AND c.patient = e.patient)"""


# The any-panel report: every analyte of a plate's export, Pt-prefixed labels, end visits.
def any_panel_report(order: str = "location, value") -> str:
    return multiplex_report(
        "SELECT plate_id, roster_size FROM books WHERE assay = 'multiplex'",
        "SELECT DISTINCT plate_id, analyte FROM mx",
        patient_pt("label"), end_visit("label"), order=order)


ANY_PANEL_REPORT = any_panel_report()


def censor_mark(text: str) -> str:
    """'lt' or 'gt' for censored text (trimmed), else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({text}), '{CENSORED_RE}') THEN "
            f"CASE WHEN starts_with(trim({text}), '<') THEN 'lt' ELSE 'gt' END END")


def censored_number(text: str) -> str:
    """The limit of censored text or the value of a plain decimal (trimmed), else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({text}), '{CENSORED_RE}') "
            f"THEN TRY_CAST(regexp_extract(trim({text}), '{CENSORED_RE}', 2) AS DOUBLE) "
            f"ELSE {decimal(f'trim({text})')} END")

# The instrument location 17(1,A3): acquisition index, run plate number, well.
LOCATION_RE = r"^([0-9]+)\(([0-9]+),(.*)\)$"
