"""Column expressions shared by sources, operators and the warehouse. All of them run in the JVM."""
