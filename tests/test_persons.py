"""Persons, their scores and cohorts on small invented tables with awkward rows."""

from __future__ import annotations

import datetime
import random

from starloom.operators import persons
from starloom.plans.customer_master import ID_TABLE, write_customer_master
from starloom.sources.store import TableStore
from tests.builders import CUSTOMER_SCHEMA, FACT_SCHEMA, sale

# customer_id, first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed
CUSTOMERS = [
    (1, "Ann", "Old", None, " ANN@x.org\u00a0", "US", None, None, None, None),
    (5, None, "New", 30, "\u2003ann@X.org", None, None, "cat", None, None),
    (3, "Anna", None, 29, "ann@x.org", "UK", None, None, "Tom", None),
    (2, "Bo", None, None, None, None, None, None, None, None),
    (4, "Bo", None, None, " \t", None, None, None, None, None),
    (6, "Éva", None, None, "ÉVA@x.org", None, None, None, None, None),
    (7, "Eva", None, None, "éva@x.org", None, None, None, None, None),
    *((i, "Guest", None, None, "guest@shop", None, None, None, None, None) for i in range(100, 160)),
]


def customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)


def test_each_column_keeps_its_latest_known_value(spark, scratch):
    store = TableStore(spark, scratch)
    master = {r["person_id"]: tuple(r) for r in write_customer_master(customers(spark), store).collect()}
    assert master[1] == (1, 3, "Anna", "New", 30, "ann@x.org", "UK", None, "cat", "Tom", None)
    assert master[2][:2] == (2, 1) and master[4][:2] == (4, 1) and master[4][5] is None
    assert master[6][:3] == (6, 2, "Eva") and master[100][:2] == (100, 60) and len(master) == 5
    ids = {r["customer_id"]: r["person_id"] for r in store.read(ID_TABLE).collect()}
    assert ids == {1: 1, 5: 1, 3: 1, 2: 2, 4: 4, 6: 6, 7: 6, **{i: 100 for i in range(100, 160)}}


def test_scores_equal_a_count_of_all_buyers(spark):
    rng = random.Random(3)
    people = [(i, *[None] * 3, f"p{i // 2}@x" if i % 5 else None, *[None] * 5) for i in range(1, 120)]
    sales = [sale(n, customer=rng.choice([None, *range(1, 130)]), date=rng.choice([None, "2021-01-31", "2021-02-01", f"2022-03-{1 + n % 28:02}"]),
                  total=rng.choice([None, "1.00", "2.50", str(n)])) for n in range(500)]
    tables = spark.createDataFrame(sales, FACT_SCHEMA), spark.createDataFrame(people, CUSTOMER_SCHEMA)
    ids = {r["customer_id"]: r["person_id"] for r in persons.person_ids(tables[1]).collect()}
    bought = {}
    for _, customer, _, _, _, _, date, _, total in sales:
        if customer in ids and date and total is not None:
            bought.setdefault(ids[customer], []).append((date, total))
    values = {p: (max(d for d, _ in b), len(b), sum(t for _, t in b)) for p, b in bought.items()}
    found = {r["person_id"]: r for r in persons.segments(*tables).collect()}
    assert found.keys() == values.keys()
    for person, own in values.items():
        scores = tuple(-(-5 * sum(other[k] <= own[k] for other in values.values()) // len(values)) for k in range(3))
        r = found[person]
        assert (r["last_sale"], r["order_count"], r["total_spent"]) == (own[0], own[1], float(own[2]))
        assert (r["recency_score"], r["frequency_score"], r["monetary_score"]) == scores


def test_a_single_buyer_and_no_buyer(spark):
    none = spark.createDataFrame([], FACT_SCHEMA)
    assert persons.segments(none, customers(spark)).collect() == [] and persons.cohorts(none, customers(spark)).collect() == []
    one = spark.createDataFrame([sale(1, customer=5, date="2021-01-31")], FACT_SCHEMA)
    assert [tuple(r)[4:] for r in persons.segments(one, customers(spark)).collect()] == [(5, 5, 5)]


def test_cohorts_count_a_person_once_a_month_over_the_turn_of_the_year(spark):
    sales = [
        sale(1, customer=1, date="2021-12-31", total="1.00"), sale(2, customer=5, date="2021-12-01", total=None),
        sale(3, customer=3, date="2022-01-01", total=None), sale(4, customer=2, date="2021-12-15", total="2.00"),
        sale(5, customer=2, date="2023-01-15", total="3.00"), sale(6, customer=101, date="2022-01-31", total="4.00"),
        sale(7, customer=150, date="2022-01-02", total="5.00"), sale(8, customer=None, date="2020-01-01"), sale(9, customer=999, date="2020-01-01"),
        sale(10, customer=4, date=None),
    ]
    found = sorted(map(tuple, persons.cohorts(spark.createDataFrame(sales, FACT_SCHEMA), customers(spark)).collect()))
    december, january = datetime.date(2021, 12, 1), datetime.date(2022, 1, 1)
    assert found == [
        (december, 0, 2, 3, 3.0, 1.0), (december, 1, 1, 1, None, 0.5), (december, 13, 1, 1, 3.0, 0.5), (january, 0, 1, 2, 9.0, 1.0)]
