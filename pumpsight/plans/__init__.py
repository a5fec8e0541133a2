"""End-to-end jobs. Each ``*_job(spark, base_dir, ...)`` reads the fleet tables
under ``base_dir`` and returns a DataFrame; SQL constants beside a job state the
same result in plain SQL over the raw tables, for checking."""
