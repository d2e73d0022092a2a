"""Column expressions shared by the operators. All are built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation."""
