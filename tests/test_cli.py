"""The command line runs a job in its own Spark application."""

from __future__ import annotations

import os
import subprocess
import sys

import duckdb


def test_job_writes_its_result(sf0001, scratch):
    out = os.path.join(scratch, "monthly")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    done = subprocess.run(
        [sys.executable, "-m", "starloom", "job", "report_time", "--tables", sf0001, "--out", out],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{out}/*.parquet')").fetchall()[0][0]
    assert n > 0


def test_help_lists_the_commands():
    from starloom.__main__ import _parser

    text = _parser().format_help()
    for command in ("load-staging", "build-star", "build-marts", "csv-to-marts", "stream-staging", "job"):
        assert command in text


def test_csv_to_marts_command_builds_every_table(sf0001, scratch):
    from starloom.operators.staging import EXPORT_COLUMNS

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Two invented export files; the second re-sells the first file's product.
    for number, rows in ((1, [("1", "1", "3/2/2021", "12.50"), ("2", "1", "3/9/2021", "7.25")]),
                         (2, [("1", "1", "4/1/2021", "1.00")])):
        lines = [",".join(EXPORT_COLUMNS)]
        for rid, pointer, date, total in rows:
            values = {"id": rid, "sale_customer_id": pointer, "sale_product_id": pointer,
                      "sale_seller_id": pointer, "sale_date": date, "sale_total_price": total,
                      "sale_quantity": "1", "product_name": "Rope", "store_name": "Shop",
                      "supplier_name": "Acme", "product_price": "3.00"}
            lines.append(",".join(values.get(c, "") for c in EXPORT_COLUMNS))
        with open(os.path.join(landing, f"export ({number}).csv"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "starloom", "csv-to-marts", "--landing", landing,
         "--store", os.path.join(scratch, "store"), "--catalog", sf0001],
        cwd=scratch, env={**os.environ, "PYTHONPATH": repo}, capture_output=True, text=True,
        timeout=900,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    counts = {}
    for line in done.stdout.splitlines():
        cells = [c.strip() for c in line.strip().strip("|").split("|")]
        if len(cells) == 2 and cells[1].isdigit():
            counts[cells[0]] = int(cells[1])
    assert len(counts) == 13
    assert counts["mock_data"] == counts["fact_sales"] == 3
    assert counts["dim_customer"] == 3 and counts["report_time"] == 2 and counts["report_stores"] == 1
