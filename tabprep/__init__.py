"""Tabular feature preparation on Spark.

Profiles columns, finds and treats outliers, reports and fills missing values,
derives text and numeric features, encodes categories, tests differences
between groups and trains and scores a random-forest classifier. Every step is
a DataFrame operator or a ``pyspark.ml`` stage, so it runs unchanged from a
laptop session to a large cluster.

Layout:

* ``tabprep.functions`` - column expressions (one value in, one value out).
* ``tabprep.operators`` - table operators: reports and fitted transforms.
* ``tabprep.sources`` - readers and writers: tables, CSV text, output folders.
* ``tabprep.plans`` - the named jobs over the passenger, application and
  manifest tables, each a function of ``(spark, folder)``.
* ``tabprep.streaming`` - incremental versions of the ingest and scoring jobs.
"""

# Saved models and written outputs are keyed by this version, so a change
# to fitted stages should come with a new version.
__version__ = "0.3.1"
