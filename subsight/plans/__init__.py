"""Whole jobs over a folder of raw tables.

Each ``run_*`` function takes a SparkSession and the folder holding the raw
Parquet tables (``subscribers``, ``usage_events``, ``dq_checks``,
``narrative_replies``) and returns a DataFrame. Parameters default to
:class:`subsight.plans.settings.JobSettings`; derived tables are written under
the session's warehouse folder, in a namespace of their own per source folder.
"""
