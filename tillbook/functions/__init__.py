"""Column expressions for strings, numbers and timestamps. All run inside the JVM."""
