"""Models, marts, reports and checks as DataFrame functions.

Every module offers pure ``DataFrame -> DataFrame`` functions, plus ``run_*``
functions of ``(spark, tables_dir)`` that read the landing tables from a folder
and return the finished relation.
"""
