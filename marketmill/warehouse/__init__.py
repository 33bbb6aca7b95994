"""The relational tables and the star schema, stored as Parquet and queried with Spark SQL."""
