"""tillroll: cleaning, profiling and analysis of shop sales and film tables on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's
built-in expressions (``tillroll.operators``); jobs in ``tillroll.plans``
chain them over the tables in a folder; ``tillroll.sources`` reads raw CSV
text lines and loads them incrementally; ``tillroll.streaming`` keeps
running totals over invoice lines that arrive as a stream.
"""

__version__ = "0.1.0"
