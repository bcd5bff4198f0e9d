"""riskloom: loan-default feature engineering, profiling and risk scoring on Apache Spark.

The library turns a relational loan history (applications plus six history tables)
into one feature row per application, profiles that table, trains and evaluates a
boosted-tree default model and scores new applications. Every step is a
``DataFrame -> DataFrame`` function that Catalyst plans and executors run; nothing
larger than a schema, a category vocabulary or a fitted model is brought to the
Spark driver.
"""

__version__ = "0.1.0"
