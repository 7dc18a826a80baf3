"""ledgerlens: audit analytics for invoice and payment ledgers on Spark.

The package turns the steps of a ledger audit (profiling and integrity checks,
growth against a driver, distribution shift, expected-spend models, duplicates
and approval-limit bunching, cohort comparison and digit tests) into
parameterised DataFrame functions that run distributed on Spark.

Layout:

* ``ledgerlens.operators`` - reusable ``DataFrame -> DataFrame`` operators.
* ``ledgerlens.functions`` - column expressions and shared building blocks
  (exact quantiles, global ordering, seeded hashing).
* ``ledgerlens.sources`` - readers, writers and table-change jobs.
* ``ledgerlens.streaming`` - Structured Streaming monitors over a ledger.
* ``ledgerlens.plans`` - ready-made audit queries bound to the ledger tables;
  each takes ``(spark, root)`` where ``root`` is the folder holding the
  tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
