"""wattline: smart-meter analytics on Spark.

Cumulative meter registers (import, export, gas) are turned into per-period
usage with DataFrame operators: first/last summaries per day and month,
dashboard reports with calendar grids, payload decoding and ingest,
replica reconciliation and Structured Streaming jobs that keep summaries
current as late rows arrive.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
