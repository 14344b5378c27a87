"""End-to-end jobs over a folder of raw tables.

Each public function of :mod:`ratinglab.plans.queries` takes a session and the folder
holding the raw Parquet tables and returns a DataFrame; jobs that write tables put them
under the session's shared output folder (see :mod:`ratinglab.sources.storage`).
"""
