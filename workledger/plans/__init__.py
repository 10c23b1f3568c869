"""The named jobs.  Each public function takes ``(spark, base)`` where ``base``
is the folder holding the stored tables, and returns a DataFrame."""
