"""Runnable jobs: each reads the tables of a data folder, runs one query, and returns
its result as a DataFrame (writing state, quarantine or snapshot tables on the way
where the job's purpose is to maintain them)."""
