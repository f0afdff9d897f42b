"""eventstar: turn exported Kafka syslog events into a queryable star schema on Spark.

The package is organised by kind of work:

- ``sources``   read CSV exports and Kafka-layout feeds; create and write warehouse tables
- ``functions`` column expressions (JSON schemas, lease patterns, IPv4 octets, epoch times)
- ``operators`` reusable DataFrame -> DataFrame steps (parsing, cleaning, keys, dimensions,
  lookups, sequences, graphs)
- ``plans``     the syslog preset: extract, clean, load, reports, incremental loads
- ``streaming`` Structured Streaming jobs over the live feed

Every operator takes and returns DataFrames in the caller's session and changes no session
setting.
"""

__version__ = "0.1.0"
