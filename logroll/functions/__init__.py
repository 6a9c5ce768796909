"""Column builders: status classes and time keys, all built-in Spark expressions."""
