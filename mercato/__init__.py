"""mercato: a retail analytics engine on Spark DataFrames.

Raw extracts of a retail chain's source systems are landed in an audited
bronze area, cleaned into silver tables, modelled into a gold star schema
(dimensions, facts and KPI tables) and checked by declarative data-quality
rules whose results are tables themselves.

Layout:

* ``mercato.functions``  - column expressions (parsing, trimming, lookups).
* ``mercato.operators``  - reusable DataFrame -> DataFrame operators
  (joins, aggregates, ranking, de-duplication).
* ``mercato.sources``    - readers and writers: raw tables, CSV, bronze
  landing, JDBC staging, partitioned export, publishing.
* ``mercato.plans``      - the retail model: silver, gold, reports, quality,
  run history and the daily run.
* ``mercato.streaming``  - incremental landing of sales files.
"""

__version__ = "0.1.0"
