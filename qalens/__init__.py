"""qalens: software-quality analytics on Spark.

Turns landed exports of a QA organisation (test cases, plans and results,
work items and worklogs, bug snapshots, crash sessions and events, CI builds,
repository issues and a release calendar) into report tables and metrics.
Every job is a DataFrame plan; see README.md for the catalogue.
"""

__version__ = "0.1.0"
