"""Ready-to-run jobs over a folder of tables.

Each function takes a SparkSession and the folder that holds the archive's tables
(``raw_posts``, ``post_payloads``, ``landing_posts``, ``delivered_posts``, ``search_runs``, one
Parquet dataset each) and returns the job's result as a DataFrame.  Jobs that write datasets
or tables write them under the session's shared checkpoint folder and return what they read
back.
"""
