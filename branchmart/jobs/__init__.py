"""Ready-made jobs over a folder of registry tables, each a function of (spark, tables_dir)."""
