"""The four staging jobs, which transform raw sources into the fact tables used to build the scorecard.

Each module has a ``stage_*`` transformation and a job that reads the sources and overwrites the table at ``target``.
"""
