"""Column expressions: parsers, labels and hash buckets that stay inside Spark's code generation."""
