"""Path parts of image and lake files.

Detections carry whatever path the detector was given: different roots, Windows
separators, with or without the channel folder.  The helpers below read the
channel folder and message id back out of such paths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slashed(path) -> Column:
    """Backslashes read as '/'."""
    return F.translate(_col(path), "\\", "/")


def file_name(path) -> Column:
    """Text after the last '/' (the whole path when there is none)."""
    return F.regexp_extract(_col(path), "([^/]*)$", 1)


def parent_component(path) -> Column:
    """The component just before the file name; NULL when the path has no '/'."""
    p = _col(path)
    return F.when(p.contains("/"), F.regexp_extract(p, "([^/]*)/[^/]*$", 1))


def parent_path(path) -> Column:
    """Everything before the last '/'; NULL when the path has no '/'."""
    p = _col(path)
    return F.when(p.contains("/"), F.regexp_extract(p, "^(.*)/[^/]*$", 1))


def stem(file) -> Column:
    """File name before its last '.'; the whole name when it has no '.'."""
    f = _col(file)
    return F.when(f.contains("."), F.regexp_extract(f, "^(.*)\\.[^.]*$", 1)).otherwise(f)


def numeric_stem_value(stem_col) -> Column:
    """The integer value of a stem made only of ASCII digits, else NULL."""
    s = _col(stem_col)
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))


def detection_post_ref(path) -> tuple[Column, Column, Column]:
    """(folder, stem, message id) a detection path refers to."""
    norm = slashed(path)
    st = stem(file_name(norm))
    return parent_component(norm), st, numeric_stem_value(st)


def scrape_day(path) -> Column:
    """The scrape day of a lake file: the first date-named folder in its path."""
    text = F.regexp_extract(_col(path), "(^|/)(scrape_date=)?([0-9]{4}-[0-9]{2}-[0-9]{2})/", 3)
    return F.when(text != "", text).try_cast("date")
