"""Reports and ETL jobs, one module per domain.

Each report is a pure function of DataFrames. A ``*_job`` function adds the
report's input and output steps (formats, codecs, catalog tables) and
returns the written result read back, and a ``run_*`` function runs the job
over a data set folder, writing under the session's shared work folder.
"""
