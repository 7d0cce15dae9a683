"""Native column expressions that take column names or SQL expressions and run in the JVM."""
