"""Merged entities, common buyers and the sales cube on small invented tables with awkward rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from starloom.operators import baskets, cube
from starloom.plans.consolidation import ID_COLUMNS, consolidate_star, id_map
from starloom.sources.store import TableStore
from tests.builders import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, STORE_SCHEMA, SUPPLIER_SCHEMA, product, sale

SELLER_SCHEMA = "seller_id bigint, first_name string, last_name string, email string, country string, postal_code string"


def _customer(number, email, country=None):
    return (number, None, None, None, email, country, None, None, None, None)


def _star(spark):
    rope = list(product(30, name=" Red  ROPE"))
    rope[13] = None
    sales = [sale(1, 2, 30, 8, 5, "2021-01-01", seller=4), sale(2, 3, 31, 9, None, None, total=None, seller=77), sale(3)]
    return {
        "star_sale": spark.createDataFrame(sales, FACT_SCHEMA),
        "star_customer": spark.createDataFrame([_customer(1, " A@x "), _customer(2, "a@X", "US"), _customer(3, "")], CUSTOMER_SCHEMA),
        "star_seller": spark.createDataFrame([(4, "Al", None, "s@x", None, None), (3, "Bo", "Li", "S@x ", None, None)], SELLER_SCHEMA),
        "star_product": spark.createDataFrame([product(20, name="red rope", reviews=9), tuple(rope), product(31, name=None), product(32, name="")], PRODUCT_SCHEMA),
        "star_store": spark.createDataFrame([(8, "Shop", *[None] * 6), (7, " SHOP ", *[None] * 6), (9, "Shop", "", *[None] * 5)], STORE_SCHEMA),
        "star_supplier": spark.createDataFrame([(5, "Sup", *[None] * 6)], SUPPLIER_SCHEMA),
    }


def test_every_entity_appears_once_and_sales_point_at_it(spark, scratch):
    star, store = _star(spark), TableStore(spark, scratch)
    found = sorted(tuple(r)[:6] for r in consolidate_star(star, store).collect())
    assert found == [(1, 1, 3, 20, 7, 5), (2, 3, 77, 31, 9, None), (3, None, None, None, None, None)]
    products = {r["product_id"]: r for r in store.read("star_product").collect()}
    assert set(products) == {20, 31, 32} and (products[20]["name"], products[20]["reviews"]) == (" Red  ROPE", 9)
    assert [tuple(r)[:4] for r in store.read("star_seller").collect()] == [(3, "Al", "Li", "s@x")]
    assert {r["store_id"]: r["name"] for r in store.read("star_store").collect()} == {7: " SHOP ", 9: "Shop"}
    assert {tuple(r) for r in store.read(id_map("star_customer")).collect()} == {(1, 1), (2, 1), (3, 3)}
    # The result is its own consolidation.
    first = {t: sorted(map(str, store.read(t).collect())) for t in star}
    assert all(store.read(t).columns == star[t].columns for t in star)
    consolidate_star({t: store.read(t) for t in star}, store)
    assert {t: sorted(map(str, store.read(t).collect())) for t in star} == first
    assert all(store.read(id_map(t)).where(f"{column} <> entity_id").isEmpty() for t, column in ID_COLUMNS.items())


def test_common_buyers_equal_a_count_of_all_pairs(spark):
    rng = random.Random(5)
    names = {n: rng.choice([None, "", f"toy {n % 15}", f"Toy {n % 15}"]) for n in range(40)}
    # Customers 50 and up are the guest checkout, on half of all sales; 40 to 49 are a second shared account.
    email = {n: "guest@shop" if n >= 50 else "office@shop" if n >= 40 else None for n in range(1, 100)}
    sales = [sale(n, rng.choice([None, 500, *range(1, 100)]), rng.choice([None, 700, *range(40)])) for n in range(600)]
    bought = defaultdict(set)
    for row in sales:
        if row[1] in email and names.get(row[3]) is not None:
            bought[email[row[1]] or row[1]].add(names[row[3]])
    buyers = Counter(n for basket in bought.values() for n in basket)
    pairs = Counter((a, b) for basket in bought.values() for a in basket for b in basket if a != b)
    expected = {(a, b): (n, n / buyers[a], n / buyers[a] * len(bought) / buyers[b]) for (a, b), n in pairs.items() if n > 1}

    def together(rows):
        return baskets.bought_together(
            spark.createDataFrame(rows, FACT_SCHEMA), spark.createDataFrame([_customer(*c) for c in email.items()], CUSTOMER_SCHEMA),
            spark.createDataFrame([product(n, name=name) for n, name in names.items()], PRODUCT_SCHEMA)).collect()

    found = {(r[0], r[1]): tuple(r)[2:] for r in together(sales)}
    assert found.keys() == expected.keys() and len(found) > 50
    assert all(abs(x - y) < 1e-9 for pair in found for x, y in zip(found[pair], expected[pair]))
    assert together([]) == []


def test_the_cube_deals_sales_once_by_person(spark, sf001):
    from starloom import jobs

    found = jobs.sales_cube(spark, sf001)
    totals = found.groupBy("grouped_by").agg({"sales": "sum", "units": "sum"}).collect()
    assert len(totals) == 16 and len({tuple(r)[1:] for r in totals}) == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Making persons distinct in all subsets needs no shuffle of the expanded rows.
    above = plan[:plan.index("Generate explode")]
    assert above.count("Exchange hashpartitioning") == 1


def test_the_cube_repeats_no_row_of_a_person(spark, sf001):
    from starloom import jobs

    plan = jobs.sales_cube(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Generate explode" in line]
    assert repeated and not any("person_id" in line for line in repeated)


def test_the_cube_counts_a_person_once_per_group(spark):
    star = _star(spark)
    sales = [sale(n, customer, date=f"202{n % 3}-01-01") for n, customer in enumerate([1, 1, 1, 1, 2, 2, None])]
    customers = spark.createDataFrame([_customer(1, None), _customer(2, None)], CUSTOMER_SCHEMA)
    found = cube.sales_cube(spark.createDataFrame(sales, FACT_SCHEMA), customers, star["star_product"], star["star_store"])
    buyers = {r["year"]: r["buyers"] for r in found.where("grouped_by = 'year'").collect()}
    assert buyers == {2020: 1, 2021: 2, 2022: 2}
    assert found.where("grouped_by = ''").first()["buyers"] == 2


def test_a_cube_of_no_sales_is_empty(spark):
    star = _star(spark)
    none = star["star_sale"].limit(0)
    assert cube.sales_cube(none, star["star_customer"], star["star_product"], star["star_store"]).collect() == []
