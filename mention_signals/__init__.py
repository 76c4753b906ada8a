"""Mention signals: do bursts of forum cashtag mentions come before stock price moves?

A library of DataFrame -> DataFrame jobs on Spark. Posts and daily price bars are
loaded, cleaned and deduplicated, cashtag mentions are counted per ticker and day,
joined to forward returns, and turned into spike, divergence and anomaly signals,
per-ticker scorecards and reports.
"""

__version__ = "0.1.0"
