"""usagemart: a Spark warehouse for BI-tool usage data.

It turns a BI tool's metadata extracts (users, database connections,
datasets, charts) and its SQL-editor query log into a star schema and a set
of usage reports, all as DataFrame jobs that run on a Spark cluster.

Subpackages:

* ``sources``   - declared schemas, table readers, snapshots, the versioned table store.
* ``functions`` - column expressions: time-zone handling, SQL text cleaning,
  SQL feature flags and table-name extraction, URI masking.
* ``operators`` - reusable DataFrame operators: latest versions, dense
  surrogate keys, dimension sync (SCD type 1 with soft deletes), key lookups.
* ``plans``     - the jobs: staging, dimensions, facts, query-log mining,
  reports, audits and whole-warehouse runs.  Every job is a function of
  ``(spark, source_dir)``.
* ``streaming`` - Structured Streaming versions of the log staging and mining jobs.
"""

__version__ = "0.1.0"
