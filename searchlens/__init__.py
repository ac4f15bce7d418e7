"""Search-quality analytics on PySpark.

Compare a baseline product search with a candidate search service on logged
traffic: replay searches, decode and store the replies, build the outcome
funnel and the per-term report, and check the stored tables. See the
``jobs`` package for one entry point per query.
"""

__version__ = "0.1.0"
