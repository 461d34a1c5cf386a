"""gavel: Spark jobs for an online-auction event topic.

The topic carries three kinds of events (persons, auctions and bids) in one
tagged envelope.  The package decodes it, derives typed views, converts bid
prices exactly, matches auctions to local sellers (unbounded or time-bounded),
maintains a keyed result table and reports on the sink, the topic and the
scraped job metrics.  Every job is a DataFrame plan, so the same code runs on
stored tables and, where it makes sense, on Structured Streaming input.
"""

__version__ = "0.1.0"
