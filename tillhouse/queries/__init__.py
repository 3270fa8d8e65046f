"""Every table, report and job as a function of ``(spark, data_dir)``, computed directly from the raw feeds.

Intended for notebooks and ad hoc analysis. The jobs write to a scratch directory that lasts for the lifetime of
the application. For scheduled runs, use ``tillhouse.plans``, which persists each stage for the next to read.
"""
