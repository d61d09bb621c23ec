"""Statistical models of sales data, fitted and applied as Spark jobs."""
