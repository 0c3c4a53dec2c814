"""The CSV landing folder: quoting, NULLs, file selection, header checks.

Every file here is written by the test; names and values are invented.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from starloom.operators.staging import EXPORT_COLUMNS
from starloom.plans.loading import load_staging
from starloom.sources.landing import read_landing
from starloom.sources.store import TableStore

HEADER = ",".join(EXPORT_COLUMNS)


def _record(**values) -> str:
    cells = []
    for c in EXPORT_COLUMNS:
        cells.append(values.get(c, ""))
    return ",".join(cells)


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_quotes_newlines_nulls_and_file_numbers(spark, scratch):
    description = '"A rope, ""extra"" strong\nsecond line"'
    _write(scratch, "MOCK_DATA (10).csv", [
        HEADER,
        _record(id="1", product_description=description, customer_first_name=" Ann "),
        _record(id="2", customer_last_name='""'),
    ])
    _write(scratch, "MOCK_DATA.CSV", [HEADER, _record(id="1", customer_first_name="Émile")])
    _write(scratch, "notes.txt", ["not,a,csv"])
    _write(scratch, "MOCK_DATA (11).csv.bak", [HEADER, _record(id="9")])
    rows = read_landing(spark, scratch).orderBy("file_id", "id").collect()
    assert [(r["file_id"], r["id"]) for r in rows] == [(0, "1"), (10, "1"), (10, "2")]
    assert rows[0]["customer_first_name"] == "Émile"
    assert rows[1]["product_description"] == 'A rope, "extra" strong\nsecond line'
    assert rows[1]["customer_first_name"] == " Ann "
    assert rows[1]["customer_last_name"] is None
    assert rows[2]["customer_last_name"] is None
    assert rows[1]["store_name"] is None


def test_a_reordered_header_is_an_error(spark, scratch):
    swapped = ["customer_first_name", "id", *EXPORT_COLUMNS[2:]]
    _write(scratch, "export (1).csv", [",".join(swapped), _record(id="1")])
    with pytest.raises((Py4JJavaError, PySparkException), match="(?i)header"):
        read_landing(spark, scratch).collect()


def test_a_header_in_another_letter_case_is_an_error_of_the_load(spark, scratch):
    _write(scratch, "export (1).csv", [HEADER.upper(), _record(id="1")])
    with pytest.raises((Py4JJavaError, PySparkException), match="(?i)header"):
        load_staging(spark, scratch, TableStore(spark, scratch + "/store"))


def test_a_file_number_that_does_not_fit_stops_the_load(spark, scratch):
    _write(scratch, "export (20240115123456).csv", [HEADER, _record(id="1")])
    with pytest.raises((Py4JJavaError, PySparkException), match="20240115123456"):
        read_landing(spark, scratch).collect()
