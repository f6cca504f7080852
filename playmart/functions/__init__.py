"""Column expressions used by the loaders and reports (all JVM-side)."""
