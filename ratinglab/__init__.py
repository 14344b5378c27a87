"""Ratings analytics and recommendation on Spark.

The package turns a raw book catalogue and raw reader reviews into clean analytic
tables, reports on them, trains and serves an ALS collaborative-filtering model, and
recommends books to both known and brand-new readers. Every operator is a plain
function over DataFrames or Columns, so operators compose into one lazy plan that
Catalyst optimises as a whole.

Sub-packages:

* ``functions`` - Column expressions (text, numbers, hashing, dates, vectors).
* ``sources``   - readers, writers, serving exports, model persistence, shared storage.
* ``operators`` - DataFrame operators: cleaning, joins, reports, training, recommending.
* ``plans``     - end-to-end jobs over a folder of raw tables.
* ``streaming`` - incremental review cleaning and rollups with Structured Streaming.
"""

__version__ = "0.1.0"
