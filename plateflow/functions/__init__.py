"""Column expressions shared by the operators (all JVM-side, inside whole-stage codegen)."""
