"""barlake: daily market bars (OHLCV) as Spark DataFrame jobs.

Raw vendor lines are cleaned and audited, modelled as a star schema, reported on with
SQL-style aggregates, explored with return statistics, turned into per-ticker features and
used to train next-day direction classifiers with MLlib.  Every operator is a lazy
``DataFrame -> DataFrame`` function; the jobs in :mod:`barlake.plans` compose them over a
folder of Parquet tables.
"""

__version__ = "0.1.0"
