"""Flight punctuality analytics on Apache Spark."""
