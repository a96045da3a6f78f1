"""Named analyses over a folder of trip tables, each a function ``(spark, tables_dir) -> DataFrame``."""
