"""Jobs and reports. Each public job takes ``(spark, root)``, where ``root`` is the folder of tables."""
