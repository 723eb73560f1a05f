"""Readers and parsers for the landing formats.

Every landing format is a set of files.  The parsers work on a DataFrame with one
row per file (``file_path``, ``body``, ...), which can come from a table of file
rows, from ``spark.read.text(..., wholetext=True)`` over a folder, or from the same
reader as a stream; parsing then runs on the executors, one file per row.
"""
