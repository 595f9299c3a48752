"""Jobs: each function takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.
Jobs that file, report or log also write their outputs under the session's
shared output folder (see ``orderlens.session``)."""
