"""tidemark: event analytics on Spark DataFrames that mean the same on tables and streams.

Operators are plain ``DataFrame -> DataFrame`` functions.  Each one is written with the
DataFrame API so Catalyst plans it; none collects rows to the driver.  Modules:

* ``sources``   readers and writers (tables, text files, message-bus payloads, sinks)
* ``functions`` column helpers and the scalable building blocks (prefix scans, bucketed
  range joins, as-of joins, sessionisation)
* ``operators`` the analytic operators (windows, joins, rules, running state, layout)
* ``streaming`` Structured Streaming forms and stateful processors
* ``plans``     named jobs that read a folder of tables and run one operator chain
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
