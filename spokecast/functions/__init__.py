"""Column expressions. All of them use only Spark built-in functions, so they run inside the JVM."""
