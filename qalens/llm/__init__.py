"""Preparing training corpora: duplicate removal, decontamination, scoring, mixing and sharding.

Each module holds one operator over a table of documents, vectors or chat
turns; :mod:`qalens.llm.jobs` applies them to a folder of tables.
"""
