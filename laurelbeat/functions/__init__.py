"""Column expressions for text and numbers. All of them run inside the JVM."""
