"""Small local models, trained with Spark on the system's historical data."""
