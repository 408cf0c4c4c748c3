"""Column expressions for text, timestamps and report lines. All run natively in the JVM."""
