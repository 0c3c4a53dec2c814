"""JDBC options: partitioned reads and batched appends (no database is started)."""

from __future__ import annotations

import pytest

from starloom.sources.jdbc import read_options, write_options


def test_partitioned_read_needs_bounds():
    with pytest.raises(ValueError):
        read_options("jdbc:x://h/db", "fact_sales", partition_column="sale_id")
    o = read_options("jdbc:x://h/db", "fact_sales", {"user": "u"}, "sale_id", 0, 10**6, 16)
    assert o["partitionColumn"] == "sale_id" and o["numPartitions"] == "16"
    assert o["lowerBound"] == "0" and o["upperBound"] == "1000000" and o["user"] == "u"


def test_append_batches_rows():
    o = write_options("jdbc:x://h/db", "dim_store")
    assert o == {"url": "jdbc:x://h/db", "dbtable": "dim_store", "batchsize": "1000"}
