"""Column expressions shared by the jobs: parsing, cleaning and keys.

All of them are built from Spark's built-in functions so they stay inside
whole-stage code generation; only the rich-text renderers in
:mod:`qalens.functions.richtext` run Python, as Arrow-batched pandas UDFs.
"""
