"""Royalty, payout and revenue analytics for a music and podcast streaming service.

The package is a set of DataFrame operators that run on Spark over whole
tables: catalogue loading and checks, bulk changes, the monthly close
(subscription fees in; host fees, label royalties and artist shares out),
financial and play-count reports, catalogue lookups and streaming totals.
"""

__version__ = "0.1.0"
