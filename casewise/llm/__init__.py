"""Preparing text for language-model training: deduplication, filtering, masking, mixing, encoding.

Every operator takes and returns DataFrames and says in its docstring what it
does with nulls, empty and very long texts, ties and repeated rows. The
``run_*`` functions apply an operator to a folder of input tables. Nothing
outside this package imports it.
"""
