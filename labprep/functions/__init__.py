"""Column -> Column building blocks. All run inside the JVM (no Python per row)."""
