"""Jobs: functions of ``(spark, root)`` that read the project's tables under ``root``
and return (or write) a result table. Each composes operators lazily, so Spark
plans the whole chain from scan to result at once."""
