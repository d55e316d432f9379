"""Prebuilt warehouse jobs for a booking application with accounts, places and visits.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write
tables also accept a warehouse, which defaults to a new one in shared scratch space.
``sql/NAME.sql`` holds the reference query that the tests compare each job's output against.
"""

from importlib import resources


def expected_sql(job_name: str) -> str:
    """Return the DuckDB reference query that reproduces the job's output from the same inputs."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
