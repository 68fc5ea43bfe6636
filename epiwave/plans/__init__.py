"""Named jobs. Each is ``job(spark, data_dir, **params) -> DataFrame`` over the stored tables
of ``data_dir`` (one Parquet table per input name)."""
