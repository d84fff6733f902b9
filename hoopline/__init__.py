"""Basketball play-by-play analytics on Apache Spark.

``functions``  Scalar SQL expressions: game clocks, dates, JSON fields, display formatting.
``operators``  DataFrame-to-DataFrame transformations.
``sources``    Readers and writers: feed documents, warehouse tables, CSV snapshots, reports.
``model``      Training, scoring and comparison of the home-win model.
``jobs``       Restartable batch jobs that update the warehouse or publish results.
``streaming``  Streaming versions of those jobs.
``plans``      Predefined queries, each taking a session and a directory of tables.
"""

__version__ = "0.1.0"
