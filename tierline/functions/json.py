"""JSON-lines helpers for the bronze loaders.

``json_text_map`` parses a line into ``map<string,string>``: a JSON string value comes back
decoded and without quotes, numbers and booleans come back as written, nested objects and
arrays as compact JSON text, and JSON ``null`` as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON proper: Spark also takes single quotes and NaN by default.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser reads numbers as doubles before it writes them as text, which turns 12.50
# into 12.5. So numbers outside strings are quoted first, with a mark that is taken off again.
_MARK = "\x01"
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
_BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'


def json_text_map(line: Column | str) -> Column:
    """Top-level members of a JSON object line as ``map<string,string>``; NULL if the line
    is not a JSON object."""
    c = F.col(line) if isinstance(line, str) else line
    quoted = F.regexp_replace(c, f"(?s){_BEFORE_NUMBER}({_NUMBER})", f'$1"{_MARK}$2"')
    parsed = F.from_json(quoted, "map<string,string>", {**_STRICT, "allowUnquotedControlChars": "true"})
    nested = lambda v: F.regexp_replace(v, rf'"\\u0001({_NUMBER})"', "$1")
    return F.transform_values(parsed, lambda _, v: nested(F.regexp_replace(v, rf"\A{_MARK}(?={_NUMBER}\z)", "")))


def is_json_object(line: Column | str) -> Column:
    """TRUE when the line is one complete JSON object and nothing else.

    The parser stops after the first value, so the line is parsed as the first element of an
    array that has a second one: anything after the object breaks the array or its length.
    """
    c = F.col(line) if isinstance(line, str) else line
    pair = F.from_json(F.concat(F.lit("["), c, F.lit(',{"\\u0001":null}]')), "array<map<string,string>>", _STRICT)
    return F.coalesce((F.size(pair) == 2) & F.get(pair, F.lit(0)).isNotNull() & F.map_contains_key(F.get(pair, F.lit(1)), F.lit(_MARK)), F.lit(False))
