"""Spark-native engine for monthly customer propensity modelling.

The package turns raw account, purchase and snapshot tables into labelled
training sets and scoring features, trains and applies tree models, ranks
accounts into deciles and centiles, and measures the ranking against what
customers went on to buy.  Every step is a lazy DataFrame plan or a
``pyspark.ml`` stage, so the work is partitioned and shuffled by Spark.

Layout:

* ``propel.functions``  column expressions (dates, hashes, parsing, scores)
* ``propel.sources``    table readers, validated ingest and table writers
* ``propel.operators``  DataFrame -> DataFrame building blocks and ML stages
* ``propel.plans``      end-to-end jobs that read a folder of tables
* ``propel.streaming``  Structured Streaming variants of the ingest jobs
"""

ACCOUNT_KEYS = ("cust_id", "acct_num")
