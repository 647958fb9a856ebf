"""Column expressions that read release years and names out of titles.

Release years exist only inside titles, as ``(YYYY)``.  Three different
year rules are in use and are kept apart on purpose:

* ``first_year``    - the first ``(YYYY)`` anywhere (year and decade reports);
* ``trailing_year`` - a ``(YYYY)`` that ends the title (search and facets);
* ``match_year``    - the last ``(YYYY)`` preceded by one white-space
  character (metadata lookup, together with ``match_name``).

YYYY is four ASCII digits and white space is space, tab, CR or LF.  The
patterns use ``\\z`` (true end of text) rather than ``$``, which in Java
also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A final "(YYYY)" with the white space before it, at the very end.
DISPLAY_SUFFIX = r"[ \t\r\n]*\([0-9]{4}\)\z"
# The first "(YYYY)" anywhere.
ANY_YEAR = r"\(([0-9]{4})\)"
# A "(YYYY)" that ends the title.
TRAILING_YEAR = r"\(([0-9]{4})\)\z"
# Longest prefix followed by one white-space character and "(YYYY)".
MATCH_NAME_YEAR = r"(?s)^(.+)[ \t\r\n]\(([0-9]{4})\)"
# Genre tokens are separated by a pipe.
GENRE_SEPARATOR = r"\|"


def _year(title: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(title, pattern, group), F.lit("")).cast("int")


def display_title(title: Column) -> Column:
    return F.regexp_replace(title, DISPLAY_SUFFIX, "")


def first_year(title: Column) -> Column:
    return _year(title, ANY_YEAR)


def trailing_year(title: Column) -> Column:
    return _year(title, TRAILING_YEAR)


def match_name(title: Column) -> Column:
    return F.when(title.rlike(MATCH_NAME_YEAR),
                  F.regexp_extract(title, MATCH_NAME_YEAR, 1)).otherwise(title)


def match_year(title: Column) -> Column:
    return _year(title, MATCH_NAME_YEAR, 2)


def genre_tokens(genres: Column) -> Column:
    """Tokens exactly as written; null genres give null, '' gives ['']."""
    return F.split(genres, GENRE_SEPARATOR, -1)
