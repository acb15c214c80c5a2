"""End-to-end jobs. Each public job takes ``(spark, root)``, where ``root`` is the folder holding
the landed tables, and returns its result as a DataFrame. Jobs that load or publish tables have a
``run_*`` companion that also performs the writes."""
