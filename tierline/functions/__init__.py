"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from tierline.functions.json import is_json_object, json_text_map
from tierline.functions.masks import (
    is_member,
    mask_email,
    mask_phone,
    register_mask_functions,
)
from tierline.functions.money import money, rate_of
from tierline.functions.ratios import safe_percent
from tierline.functions.text import strip_spaces, upper_trimmed
from tierline.functions.times import (
    parse_utc_timestamp,
    seconds_between,
    utc_date,
    utc_literal,
)

__all__ = [
    "is_json_object",
    "json_text_map",
    "is_member",
    "mask_email",
    "mask_phone",
    "register_mask_functions",
    "money",
    "rate_of",
    "safe_percent",
    "strip_spaces",
    "upper_trimmed",
    "parse_utc_timestamp",
    "seconds_between",
    "utc_date",
    "utc_literal",
]
