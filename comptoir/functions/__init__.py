"""Column expressions used by the cleaning rules and reports; all run JVM-side."""
