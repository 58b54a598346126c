"""clinlake: clinical bulk-export analytics on Spark.

FHIR R4 Patient, Observation and Encounter exports land in Bronze tables, are
flattened and deduplicated into typed Silver tables, validated by distributed
quality rules and summarised into population-health marts.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions (parsing, dates, ages, references)
* ``sources``    readers and writers for tables and raw export lines
* ``operators``  DataFrame -> DataFrame transforms (Silver, marts, quality, ...)
* ``plans``      jobs over a folder of stored tables, one per report
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
