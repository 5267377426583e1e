"""skein: Spark jobs over Q&A post dumps, passenger and medal lists, and a social-message feed.

``skein.sources`` turns raw lines into typed DataFrames, ``skein.operators``
answers questions over them, ``skein.plans`` wires the two into jobs that
take a data set folder, and ``skein.streaming`` runs the continuous jobs.
``python -m skein`` lists and runs the jobs, ingests a data set once, and
starts the continuous jobs.
"""
