"""Preparation of text collections for language-model training, as Spark jobs.

Every module holds one operator with a general interface; ``queries`` applies
each of them to a folder of tables. Nothing outside this package imports it.
"""
