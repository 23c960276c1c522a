"""Attendance models, fitted with Spark aggregations or MLlib and scored as Spark jobs."""
