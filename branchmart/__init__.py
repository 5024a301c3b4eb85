"""Consolidate data reloaded again and again from many branch offices into one current mart.

Each office's raw rows carry a load generation; the newest generation of an
office is its current snapshot. The mart holds every office's current rows
with a key, without the loader's bookkeeping columns, tagged with the office
code. Everything is expressed as Spark DataFrame and SQL plans.

Subpackages: ``functions`` (column building blocks), ``operators`` (snapshots,
staging, unions, reports), ``plans`` (published views and listing checks),
``sources`` (declared tables, landing, export), ``streaming`` (the mart kept
current from a stream) and ``jobs`` (ready-made jobs over a folder of tables,
also runnable as ``python -m branchmart``).
"""
