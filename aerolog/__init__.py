"""Drone telemetry and parking-ticket feed analytics on Spark.

Producers put tickets and drone telemetry on one stream as 29-key JSON messages; the
stream is archived by hour and read back for per-drone statistics, flight checks and
alerts. Subpackages:

* ``sources``: tables, ticket CSV files, archive files and the stream landing folder;
* ``functions``: column functions for framing, the wire and typed layers and hour keys;
* ``operators``: DataFrame-to-DataFrame steps shared by batch and streaming jobs;
* ``plans``: the jobs, each a function of a session and a table folder;
* ``streaming``: the continuous consumers (typed table, archive, alerts, reports).
"""
