"""The incident jobs: each public function takes ``(spark, data_dir)``, reads
the tables it needs from ``data_dir`` and returns a DataFrame.  Reference SQL
constants beside them state the same results in plain SQL over the same
tables, for testing."""
