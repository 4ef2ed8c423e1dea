"""The warehouse jobs, each a Spark plan over the raw tables: bronze, silver and gold layers,
quality checks, incremental merges, refresh and rollback, analytics and models."""
