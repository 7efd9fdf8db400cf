"""Reading inputs: the message feed (batch, file replay or Kafka), scorecard
CSV files and stored tables (Parquet or JDBC)."""
