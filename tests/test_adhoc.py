"""SQL over the warehouse's tables by name."""

from collections import defaultdict

from starmart.jobs.adhoc import query_warehouse_in_sql
from starmart.plans.warehouse import STEPS


def test_default_query_finds_halved_sales(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {tuple(r)[:4]: tuple(r)[4:] for r in query_warehouse_in_sql(spark, folder).collect()}
    products = {r.product_id: (r.product_category, r.product) for r in spark.table("dim_product").collect()}
    sums = defaultdict(float)
    for r in spark.table("fact_sales").collect():
        if r.order_date and r.product_id in products and r.sales is not None:
            sums[products[r.product_id], r.order_date.year * 4 + (r.order_date.month - 1) // 3] += r.sales
    halved = {(*p, q // 4, q % 4 + 1): (s, sums[p, q - 1]) for (p, q), s in list(sums.items())
              if (p, q - 1) in sums and s < sums[p, q - 1] / 2}
    assert halved and got.keys() == halved.keys()
    assert all(abs(a - b) < 1e-6 * max(1, abs(b)) for k in got for a, b in zip(got[k], halved[k]))


def test_all_tables_answer_in_any_case(spark, data_root):
    text = " UNION ALL ".join(f"SELECT count(*) AS n FROM {name.upper()}" for name in STEPS)
    assert query_warehouse_in_sql(spark, f"{data_root}/sf0.001", text).count() == len(STEPS)
