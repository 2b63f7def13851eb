"""Jobs: each reads the raw tables under a folder, runs the operators and returns or writes results.

Functions named after a job take ``(spark, base_dir)`` and return the result
DataFrame without writing anything.  ``run_*`` functions are the submitted
jobs: they take input and output paths and write every table the job owns.
"""
