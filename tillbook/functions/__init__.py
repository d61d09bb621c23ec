"""Column expressions. All are Spark built-ins, so they work in batch and streaming plans."""
