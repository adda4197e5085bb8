"""Named jobs: each takes ``(spark, root)`` where ``root`` is a folder of tables
(``<name>.parquet``), and returns a lazy DataFrame. Parameters default to the
values documented on each job; callers can pass others."""
