def test_reports_can_read_the_materialised_fact(spark, small_tables_dir, odd_tables_dir):
    from tidemark.plans import orders, sales

    orders.write_sales_fact(spark, "fact_lines_for_test", small_tables_dir, 4)
    want = sorted(sales.monthly_sales(spark, small_tables_dir).collect())
    spark.conf.set(orders.SALES_FACT_TABLE_KEY, "fact_lines_for_test")
    try:
        fact = orders.clean_sales_lines(spark, small_tables_dir)
        plan = sales.orders_of(fact)._jdf.queryExecution().executedPlan().toString()
        other = orders.clean_sales_lines(spark, odd_tables_dir).count()
        orders.write_sales_fact(spark, "fact_lines_for_test", small_tables_dir, 4)
        got = sorted(sales.monthly_sales(spark, small_tables_dir).collect())
    finally:
        spark.conf.unset(orders.SALES_FACT_TABLE_KEY)
    assert [(r.Month, round(r.Actual, 6)) for r in got] == [(r.Month, round(r.Actual, 6)) for r in want]
    assert other == orders.clean_sales_lines(spark, odd_tables_dir).count()
    assert "Exchange hashpartitioning(salesorderkey" not in plan
