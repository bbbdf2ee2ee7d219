"""Predefined analytical queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables listed in ``mirqam.sources.catalog``. Queries that run a job write
its output to a scratch folder. To persist the output, call the job in ``mirqam.plans`` or
``mirqam.streaming`` directly.
"""
