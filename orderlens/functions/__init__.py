"""Column-level helpers: built-in expressions only, so they stay JVM-side."""
