"""channelwise: marketing data quality and channel analytics on Spark.

Subpackages:

* ``functions`` -- column expressions (parsers, text normalisation, rendering);
* ``operators`` -- reusable DataFrame operators (copy groups, constraints,
  row numbering, count expansion);
* ``sources`` -- readers for staged exports and CSV files, JDBC reads, writers;
* ``plans`` -- the jobs: loads, quality log, audits, metrics, QA, warehouse;
* ``streaming`` -- incremental and Structured Streaming loads.
"""
