"""Text clean-up: names of the gold dimensions and SQL statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay.

    Spark's ``trim`` removes exactly the space character, which is the rule we want.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)


def upper_trimmed(col: Column | str) -> Column:
    """Space-trimmed text upper-cased by the Unicode default full mapping (``ß`` -> ``SS``)."""
    return F.upper(strip_spaces(col))


# Quoted texts and comments of a SQL statement, then everything else. Unclosed ones run to the end.
_QUOTED = r"'(?:[^']++|'')*+(?:'|\z)"
_COMMENT = r"--[^\n]*+|/\*.*?(?:\*/|\z)"
_SQL_PARTS = rf"(?s){_QUOTED}|{_COMMENT}|[^'/-]++|."


def statement_shape(statement: str) -> Column:
    """A SQL statement without what changes from run to run, so that recurring statements are equal.

    Quoted texts and numbers become ``?``, and lists of them one ``?``. Comments go, A-Z become
    lower case, and white space becomes single spaces. NULL stays NULL.
    """
    parts = F.regexp_extract_all(F.col(statement), F.lit(_SQL_PARTS), F.lit(0))
    bare = F.transform(parts, lambda p: F.when(p.startswith("'"), "?").when(p.startswith("--") | p.startswith("/*"), " ").otherwise(p))
    numbers = F.regexp_replace(F.array_join(bare, ""), r"[0-9]++(?:\.[0-9]++)?+", "?")
    lists = F.regexp_replace(numbers, r"\?(?:[ \t\r\n]*+,[ \t\r\n]*+\?)++", "?")
    lower = F.translate(lists, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, r"[ \t\r\n]++", " "))
