"""Operators for preparing language-model training data with Spark.

Each module holds one operator with its general interface, and the job that applies it to the
``documents``, ``pages`` or ``conversations`` table of a data folder. Nothing outside this
subpackage imports it.
"""
