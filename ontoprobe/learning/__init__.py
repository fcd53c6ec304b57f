"""Models trained with Spark ML on audit data."""
