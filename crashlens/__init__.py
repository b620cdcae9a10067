"""crashlens: road-collision analytics on Spark.

Every query is a lazy DataFrame built from Spark's own operators. Query
functions take ``(spark, root)``, where ``root`` is a folder holding one
Parquet table per crash table; each also exposes ``.plan``, the pure
DataFrame-to-DataFrame function behind it, for use on tables you already
have.
"""

__version__ = "0.1.0"
