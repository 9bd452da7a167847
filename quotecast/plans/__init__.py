"""Jobs: each reads the tables under a root folder, runs operators and writes its outputs.

Every job takes ``(spark, root, ...)`` and returns the DataFrame it produced.
Jobs that must persist a table write it under ``out`` (default: a fresh folder
below the session's ``spark.checkpoint.dir``) and return what they wrote.
"""
