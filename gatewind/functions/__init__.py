"""Column expressions shared by every layer. All of them run in the JVM."""
