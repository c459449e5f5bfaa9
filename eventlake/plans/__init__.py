"""End-to-end jobs and reports.

Every public function here takes ``(spark, tables_dir, ...)``, reads the tables it
needs from ``tables_dir`` and returns a lazy DataFrame (jobs that publish data
write it first and return what they wrote).
"""
