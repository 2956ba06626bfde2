"""textkv: batch and streaming text and key-value analytics on Spark.

The library reads line-oriented text, tokenizes it and counts words while
keeping side metrics such as blank lines, groups and combines values per key
(with user combiners and hot-key fan-out), and writes results as plain text,
as one directory per key, or as one named file per key with optional header,
footer, custom names and a manifest of what was written.

Every operator is a plain function over DataFrames built on the public
PySpark API; the heavy lifting stays inside Spark's JVM operators.
"""

__all__ = ["session", "sources", "functions", "operators", "sinks", "plans", "streaming"]
