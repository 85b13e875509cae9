"""Column-level functions: measure parsing, code forms and page stamps."""

from tradeload.functions.codes import chapter, file_year, heading, numeric_code
from tradeload.functions.measures import is_decimal_text, measure_conforms, parse_measure
from tradeload.functions.stamps import (
    format_load_time,
    local_load_time,
    normalize_stamp,
    page_stamp,
    raw_stamp,
)

__all__ = [
    "chapter",
    "file_year",
    "format_load_time",
    "heading",
    "is_decimal_text",
    "local_load_time",
    "measure_conforms",
    "normalize_stamp",
    "numeric_code",
    "page_stamp",
    "parse_measure",
    "raw_stamp",
]
