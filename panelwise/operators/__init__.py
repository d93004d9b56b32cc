"""DataFrame transformations that are independent of sources and sinks.

Most are lazy. Those that iterate, reuse a result or check a lookup's size run Spark jobs eagerly
and checkpoint their results in ``spark.checkpoint.dir``.
"""
