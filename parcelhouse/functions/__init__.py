"""Column expressions shared by all jobs. They use only Spark built-in functions, avoiding Python UDF overhead."""
