"""Tables, loads and reports composed from the operators.

Each public job takes ``(spark, root)``, where ``root`` is the folder holding
the input tables, and returns a DataFrame.  Jobs that write tables put them
below the shared folder named by ``spark.checkpoint.dir`` and return what
they wrote, read back.  The ``*_from`` functions hold the logic over
DataFrames so they can be reused on any source.
"""
