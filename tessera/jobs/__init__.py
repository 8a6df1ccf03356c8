"""Entry points ``job(spark, tables_dir)`` that read stored tables and run one analysis."""
