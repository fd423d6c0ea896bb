"""Column expressions for timestamps, network addresses and payload text. All run in the JVM."""
