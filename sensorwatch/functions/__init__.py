"""Column expressions. Everything here is a built-in Spark expression except city folding."""
