"""Column expressions built only from Spark's built-in functions (JVM-side, codegen-friendly)."""
