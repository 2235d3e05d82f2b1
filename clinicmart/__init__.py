"""PySpark reporting, ingestion and data repair jobs for a clinic group's data warehouse.

Each job is a function that takes a Spark session and a table source; see ``clinicmart.jobs`` for the registry.
"""

__version__ = "0.1.0"
