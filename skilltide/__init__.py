"""Job-market and technology-trend analytics on Spark.

Six sources (search trends, advertised salaries, code repositories, developer surveys, a job board and a
remote-job feed) are ingested into bronze tables, cleaned into silver tables and combined in a star schema
for reporting. Each source has its own package, with entry points in its ``queries`` module.
"""

__version__ = "0.1.0"
