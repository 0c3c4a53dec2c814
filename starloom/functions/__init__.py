"""Column expressions used across the library.

All of them build native Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from starloom.functions.keys import checksum_key, record_key, wide_key
from starloom.functions.money import (
    cents,
    mean_half_up,
    money,
)
from starloom.functions.text import email_key, full_name, normal_form
from starloom.functions.typing import (
    as_decimal,
    as_integer,
    file_number,
    loaded_file_number,
    is_export_file,
    parse_date,
)

__all__ = [
    "as_decimal",
    "as_integer",
    "cents",
    "checksum_key",
    "file_number",
    "loaded_file_number",
    "email_key",
    "full_name",
    "is_export_file",
    "mean_half_up",
    "money",
    "normal_form",
    "parse_date",
    "record_key",
    "wide_key",
]
