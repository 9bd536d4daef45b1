"""Column expressions that use only Spark built-ins and are ANSI-safe and time zone independent."""
