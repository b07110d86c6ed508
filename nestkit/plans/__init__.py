"""Ready-made queries and jobs over a folder of tables.

Each query function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns a lazy DataFrame. Each ``run_*`` job takes input
and output locations, writes its result and returns nothing.
"""
