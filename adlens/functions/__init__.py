"""Column expressions: parsing, slugs, flags and text rules.

Everything here builds native Spark expressions, so the work stays inside the
JVM and whole-stage code generation.
"""
