"""evlake: PySpark jobs for electric-vehicle registration exports.

The package unpacks JSON export envelopes into a typed registration table,
checks and profiles it, builds a row-grain star and a normalized dimensional
model, publishes Parquet and catalog tables, and ranks makes, models and
places. Every operator is a function from DataFrames to DataFrames built on
the DataFrame and SQL APIs; importing a module starts no Spark session.
"""

__all__ = ["schemas"]
