import pytest
from oracle import assert_same_rows, duckdb_frame

from tidemark.plans import warehouse


@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
def test_fact_table_matches_sql_and_finds_its_dimensions(spark, request, scale):
    folder = request.getfixturevalue(scale)
    fact = warehouse.sales_warehouse_load(spark, folder)
    assert_same_rows(fact, duckdb_frame(folder, warehouse.SALES_WAREHOUSE_LOAD_SQL), ["salesorderkey", "line_number"])
    tables = {"dim_customer": "customerkey", "dim_product": "productkey", "dim_territory": "salesterritorykey", "dim_salesperson": "employeekey"}
    for table, key in tables.items():
        assert fact.join(spark.table(table), key, "left_anti").count() == 0
        assert spark.table(table).where(f"{key} = -1").count() == 1
