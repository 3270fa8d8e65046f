"""Column expressions for money, text and time. All stay inside the JVM."""
