"""Operators that prepare text, page and vector data for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with its
own parameters; ``queries`` applies them to the tables of a folder.
"""
