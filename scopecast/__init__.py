"""scopecast: entity-level feature engineering and linear regression on Spark.

The library turns an entity table and its one-to-many child tables (sector
revenue shares, environmental activities, development-goal commitments) into
one row of model features per entity, selects and standardises those
features, cross-validates and fits least-squares models for several targets,
and writes keyed predictions.  Every step is a Spark DataFrame job; only small
fitted state (vocabularies, selected names, moment matrices, coefficients)
ever reaches the Spark driver.

Subpackages:

* ``sources``   - table schemas, parquet inputs, delivered-CSV ingest, sinks.
* ``functions`` - column-level helpers (rounding, NaN handling, hashing).
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs built from the operators.
"""

__all__ = ["sources", "functions", "operators", "plans"]
