"""Hot keys: one key, file or group of copies carrying a third of all rows.

Results are compared with brute-force answers computed in Python over the
same invented rows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starloom.operators import checks, marts
from starloom.operators import star as star_ops
from tests.builders import FACT_SCHEMA, STORE_SCHEMA, sale, staging_rows

N = 900


def _rows():
    rows = []
    for i in range(1, N + 1):
        # A third of the sales point at record 1; some at records that do not exist.
        pointer = "1" if i % 3 == 0 else ("5000" if i % 97 == 0 else str(i))
        rows.append({"file_id": 1 + i % 2, "id": str(i % 450 + 1), "sale_customer_id": pointer,
                     "store_name": "Flagship" if i % 3 else f"Shop {i % 7}"})
    # A third of the rows are copies of one record.
    rows += [{"file_id": 9, "id": "7", "store_name": "Flagship", "sale_customer_id": "7"}] * (N // 2)
    return rows


def test_reference_check_with_a_hot_pointer(spark):
    rows = _rows()
    staging = staging_rows(spark, rows).repartition(6)
    keys = {r.get("file_id", 1) * 1000 + int(r["id"]) for r in rows}
    expected = Counter()
    for r in rows:
        ref = r.get("file_id", 1) * 1000 + int(r["sale_customer_id"])
        if ref not in keys:
            expected[(r.get("file_id", 1) * 1000 + int(r["id"]), ref)] += 1
    got = Counter(
        (x["sale_id"], x["key_value"])
        for x in checks.foreign_key_violations(staging).where(F.col("column_name") == "customer_id").collect()
    )
    assert got == expected and sum(got.values()) > 0


def test_duplicates_with_a_huge_group_of_copies(spark):
    rows = _rows()
    staging = staging_rows(spark, rows).withColumn("source_file", F.lit("x (1).csv")).repartition(6)
    counted = Counter(tuple(sorted(r.items())) for r in rows)
    expected = sorted((dict(k)["id"], n) for k, n in counted.items() if n > 1)
    got = sorted((r["id"], r["copies"]) for r in checks.duplicate_records(staging).collect())
    assert got == expected
    assert max(n for _, n in got) >= N // 2


def test_store_report_with_a_store_on_two_thirds_of_sales(spark):
    stores = [(1, "Flagship", None, "Port", None, "US", None, None)] + [
        (k, f"Shop {k}", None, "Town", None, "US", None, None) for k in range(2, 9)
    ]
    sales = [sale(i, store=1 if i % 3 else 2 + i % 7, total=f"{1 + i % 5}.25") for i in range(3000)]
    fact = spark.createDataFrame(sales, FACT_SCHEMA).repartition(8)
    got = {r["store_id"]: (r["order_count"], r["revenue"])
           for r in marts.report_stores(fact, spark.createDataFrame(stores, STORE_SCHEMA)).collect()}
    expected: dict[int, list] = {}
    for s in sales:
        e = expected.setdefault(s[4], [0, 0])
        e[0] += 1
        e[1] += float(s[8])
    assert got == {k: (n, round(v, 2)) for k, (n, v) in expected.items()}


def test_dimension_dedup_with_a_hot_record_key(spark):
    rows = [{"id": "1", "customer_first_name": f"name{i % 13}"} for i in range(N)] + [
        {"id": "2", "customer_first_name": "solo"}
    ]
    dim = star_ops.dim_customer(staging_rows(spark, rows).repartition(7))
    got = {r["customer_id"]: r["first_name"] for r in dim.collect()}
    assert got == {1001: min(f"name{i}" for i in range(13)), 1002: "solo"}
