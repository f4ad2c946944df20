"""encore: a Spark-native analytics engine for music-listening data.

The library loads raw JSON activity logs and song metadata into typed staging
tables, builds a star schema (a song-play fact with user, song, artist and time
dimensions), and answers analytic, profiling and storage-layout questions about
it.  Every job is a DataFrame plan: Catalyst and the adaptive executor choose
joins, partitioning and codegen.

Sub-packages:

* ``encore.functions`` - column expressions (time parts, text widths, value text).
* ``encore.sources``   - readers for the raw sources and the typed loads.
* ``encore.operators`` - reusable building blocks (star transforms, top-k,
  constraints, sessions, graph algorithms, sketches).
* ``encore.plans``     - the jobs and reports, each a function of DataFrames plus
  a thin ``*_job(spark, source_dir)`` wrapper that reads the source tables.
* ``encore.streaming`` - Structured Streaming versions of the event jobs.
"""

__version__ = "0.1.0"
