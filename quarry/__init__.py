"""quarry: Spark jobs over web visit logs, job vacancies, Q&A post dumps and
device readings.

Every job is a function from DataFrames to a DataFrame, built only from
Spark's DataFrame, SQL, MLlib and Structured Streaming APIs, so Catalyst plans
the whole pipeline and the work scales with the cluster.
"""

__all__ = ["session"]
