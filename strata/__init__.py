"""Layered lakehouse pipelines on Spark.

Sources read landing files, databases and catalog tables; operators clean, type,
join, de-duplicate and mask columns; sinks publish tables by replace, partition
overwrite and keyed merge; plans chain those steps into the billing, collection
portfolio and renewal jobs; streaming runs the same steps over arriving files.
Every operator is a function over DataFrames built from Spark's own functions.
"""

__version__ = "0.1.0"
