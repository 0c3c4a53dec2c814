"""Write the master record of every person, and which person each customer id is."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.persons import master_records, person_ids
from starloom.sources.store import TableStore

MASTER_TABLE = "customer_master"
ID_TABLE = "customer_person_ids"


def write_customer_master(customers: DataFrame, store: TableStore) -> DataFrame:
    """Write both tables in one commit; return the master records as written."""
    store.write_all({MASTER_TABLE: master_records(customers), ID_TABLE: person_ids(customers)})
    return store.read(MASTER_TABLE)
