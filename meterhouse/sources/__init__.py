"""Data sources and sinks: landing directories, message topics, Parquet tables and JDBC databases."""
