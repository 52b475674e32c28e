"""Column expressions shared by the models. All use only Spark built-in functions."""
