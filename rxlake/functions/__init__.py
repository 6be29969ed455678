"""Column expressions for parsing and cleaning feed text. All use built-in Spark functions and are safe in ANSI mode."""
