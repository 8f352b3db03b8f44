"""Report jobs. Each public job takes ``(spark, tables_dir, **params)`` and
returns a DataFrame; the operators underneath take and return DataFrames.

Modules: :mod:`testing` (test management), :mod:`bugs`, :mod:`work_items`,
:mod:`releases` (release health and crashes), :mod:`repos` (repository
issues) and :mod:`builds` (CI builds).
"""
