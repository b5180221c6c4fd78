"""End-to-end jobs over a folder of tables; every query takes ``(spark, tables_dir)``."""
