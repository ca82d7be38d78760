"""End-to-end jobs. Each job takes a Spark session and the folder holding the
input tables (``log_lines``, ``log_files``, ``ledger_entries``, ``stores``,
``forecast_requests`` as parquet) and returns a DataFrame. Jobs that must leave
tables behind write them below the session's work folder
(:func:`tillcast.session.work_dir`)."""
