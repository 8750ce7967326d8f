"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of texts; ``jobs`` applies them to a
folder of tables. Python functions that run in tasks are imported by the executors, so
the package must be installed there or shipped with ``--py-files``.
"""
