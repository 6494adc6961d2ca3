"""revcycle: hospital revenue-cycle analytics on Apache Spark.

Raw landing tables (patients, providers, encounters, diagnoses, procedures,
claims and denials, all text as delivered) are cleaned into typed staging
tables that keep the latest version of every record, then combined into
claim, receivables, provider and payer models guarded by declared data checks.

Every transformation is a function from DataFrames to a DataFrame; nothing
runs until the caller triggers an action or writes a table.
"""

__version__ = "0.1.0"
