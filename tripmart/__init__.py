"""Trip analytics on Spark.

Loads landed taxi trip files into a typed raw layer, cleans and categorises
the trips, publishes a fact table and six aggregate marts guarded by data
tests, and feeds dashboard datasets, incremental loads and streams from the
same DataFrame functions.
"""

__all__ = ["schemas", "storage"]
