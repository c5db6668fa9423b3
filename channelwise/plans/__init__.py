"""The jobs, each ``job(spark, data_dir) -> DataFrame``, and their expected-result SQL."""
