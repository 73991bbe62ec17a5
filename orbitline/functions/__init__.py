"""Column builders.  All are native Spark expressions, so they stay inside
whole-stage code generation; none calls into Python per row."""
