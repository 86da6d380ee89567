"""Named queries: every report and job as a function of a session and a dataset folder.

A report reads the dataset's tables. A job runs in a sandbox that starts from them and returns what it wrote, so
it can be tried on exported data without changing any. ``sql/`` states most results a second time, for the tests.
"""
