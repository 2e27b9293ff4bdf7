"""Row-level rules, written as Spark SQL expressions to take advantage of code generation."""
