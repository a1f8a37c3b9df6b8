"""Ready-to-run jobs.  Each takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns its result as a DataFrame.  Jobs that
persist results write them below the session's shared folder
(``spark.checkpoint.dir``) and return the table as read back."""
