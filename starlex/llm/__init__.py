"""Operators that prepare a text corpus for training language models.

Nothing else in starlex imports this subpackage. Its tasks additionally require ``xxhash``, and those that write token
files also require ``tokenizers`` and ``zstandard``.
"""
