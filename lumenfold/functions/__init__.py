"""Column expressions: text, date/time and JSON (VARIANT) helpers, all JVM-side."""
