"""End-to-end jobs: read a ledger folder, run operators, write outputs.

Each job takes ``(spark, data_dir)`` plus optional parameters and returns its
result DataFrame; jobs with outputs write them under a fresh folder in the
shared work folder (``spark.checkpoint.dir``) unless an output path is given.
"""
