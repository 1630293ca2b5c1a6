"""Predefined queries with the signature ``query(spark, data_dir)``, in one package per subject area.

Queries that write also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``.sql`` files next to each module contain the equivalent SQL queries; see ``plain_sql``.
"""
