"""PySpark jobs for an HR data warehouse and its analytics."""
