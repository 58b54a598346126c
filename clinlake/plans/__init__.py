"""Jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the Bronze and reference
tables (``fhir_patient.parquet``, ``fhir_observation.parquet``, ...), composes
the operators and returns the resulting DataFrame.  Where a job's result can be
stated in SQL, the module holds that SQL as a constant; it reads the same
tables, registered as views under their names, in DuckDB.
"""
