"""Column expressions for parsing schemaless records. All of them run in the JVM."""
