"""Layout label grammars: blanks, standards, patients and visits.

Patient labels come in three styles, each read by its own grammar:

* bare            ``98T1``     -- :func:`patient_bare`
* optional prefix ``PT#7 T4``  -- :func:`patient_optional_prefix` (after removing spaces)
* Pt prefix       ``Pt12T3``   -- :func:`patient_pt_prefix`

Every predicate is null-safe: a NULL label never matches, so unlabelled wells fall on the
unknown side of every split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateflow.functions.numbers import parse_whole_number

SERIES_STANDARD = r"^S(\d+)$"            # S1, S12 -- not Sample
LABELLED_STANDARD = r"[Ss]tandard"       # Standard 3 [25 ng/uL]
STANDARD_NAME = r"[Ss]tandard \d+"       # Standard 10 keeps both digits
BRACKET = r"\[(.*?)\]"                   # text inside the first [ ... ]
LEADING_NUMBER = r"^(\d+(?:\.\d*)?)"     # digits, optional point and digits
VISIT_MARK = r"[tT]\d"


def _matches(label: Column, pattern: str) -> Column:
    return F.coalesce(label.rlike(pattern), F.lit(False))


def _group(text: Column, pattern: str, idx: int = 1) -> Column:
    """Capture group ``idx`` of the first match, NULL when there is no match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, idx))


def is_blank(label: Column) -> Column:
    """Blank wells: the label contains ``BLANK`` (case-sensitive, so ``Blank`` is not one)."""
    return F.coalesce(label.contains("BLANK"), F.lit(False))


def is_series_standard(label: Column) -> Column:
    """A dilution-series standard: ``S`` followed by digits only."""
    return _matches(label, SERIES_STANDARD)


def series_level(label: Column) -> Column:
    return _group(label, SERIES_STANDARD).try_cast("int")


def is_labelled_standard(label: Column) -> Column:
    """A standard that carries its own concentration: contains ``Standard`` or ``standard``."""
    return _matches(label, LABELLED_STANDARD)


def standard_name(label: Column) -> Column:
    return F.regexp_substr(label, F.lit(STANDARD_NAME))


def bracket_text(label: Column) -> Column:
    return _group(label, BRACKET)


def bracket_concentration(label: Column) -> Column:
    """Leading decimal inside the first brackets; the unit is ignored (ng/mL, ng/µL alike)."""
    return _group(bracket_text(label), LEADING_NUMBER).try_cast("double")


def bracket_unit(label: Column) -> Column:
    b = bracket_text(label)
    rest = F.trim(F.regexp_replace(b, LEADING_NUMBER, ""))
    return F.when(rest != "", rest)


def strip_spaces(label: Column) -> Column:
    """Remove U+0020 spaces only; other white space stays."""
    return F.replace(label, F.lit(" "), F.lit(""))


def patient_bare(label: Column) -> Column:
    """Text before the last t/T followed by a digit, as a whole number (``98T1`` gives 98)."""
    return parse_whole_number(_group(label, r"(?s)^(.*)" + VISIT_MARK))


def patient_optional_prefix(label: Column) -> Column:
    """From the first character that is none of ``( P t T # ? )`` to before the last visit
    mark, as a whole number: ``98T1`` 98, ``PT#7T4`` 7, ``Pt12t3`` 12, ``pt7T1`` NULL.

    Apply to labels with spaces already removed.
    """
    return parse_whole_number(_group(label, r"(?s)^[()PtT#?]*([^()PtT#?].*)" + VISIT_MARK))


def patient_pt_prefix(label: Column) -> Column:
    """Text after the first ``Pt`` up to before the last visit mark: ``Pt12t3`` gives 12."""
    return parse_whole_number(_group(label, r"(?s)Pt(.+)" + VISIT_MARK))


def first_visit(label: Column) -> Column:
    """The first t/T followed by a digit anywhere in the label, upper-cased."""
    return F.upper(F.regexp_substr(label, F.lit(VISIT_MARK)))


def end_visit(label: Column) -> Column:
    """A t/T and one digit at the very end of the label, upper-cased."""
    return F.upper(F.regexp_substr(label, F.lit(VISIT_MARK + r"\z")))


# The instrument location ``17(1,A3)``: acquisition index, run plate number, well.
LOCATION = r"^(\d+)\((\d+),(.*)\)$"
# The well of a location as the reports read it: after ``(digits,`` up to the final ``)``.
LOCATION_WELL = r"\(\d+,(.+)\)"


def location_acq(location: Column) -> Column:
    return _group(location, LOCATION, 1).try_cast("int")


def location_run_plate(location: Column) -> Column:
    return _group(location, LOCATION, 2).try_cast("int")


def location_part_well(location: Column) -> Column:
    return _group(location, LOCATION, 3)


def location_well(location: Column) -> Column:
    return _group(location, r"(?s)" + LOCATION_WELL)
