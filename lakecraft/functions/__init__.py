"""Column expressions shared by the models (JVM-side, codegen friendly)."""
