"""tidemark: product-event and telemetry analytics on Apache Spark.

Client events, metric points, trace spans, logs and infrastructure samples are
validated, deduplicated and typed with DataFrame expressions, then turned into
sessions, funnels, alert episodes, cost and reliability reports.  Every
operator is a plain function from DataFrames to a DataFrame, so batch jobs,
streaming jobs and tests share one implementation.
"""

__version__ = "0.1.0"
