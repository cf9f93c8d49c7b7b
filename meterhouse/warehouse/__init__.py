"""Star schema with four dimension tables and three fact tables, whose constraints are validated in Spark."""
