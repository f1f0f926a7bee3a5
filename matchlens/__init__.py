"""Match analytics on Spark: curation, rankings, summaries, models and streams.

See ``matchlens.catalog`` for one function per named analysis and
``matchlens.plans.jobs`` for the curation and insight jobs.
"""
