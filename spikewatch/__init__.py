"""Traffic-spike detection for filing-archive access logs, built on Spark.

The package turns raw log lines into typed requests, learns each company's
usual request count for every slot of the day, flags live windows that far
exceed it, and reports the alerts.  Every transform is a plain
``DataFrame -> DataFrame`` function, so the same code runs over historical
files and over Structured Streaming sources.
"""

from spikewatch.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
