"""Predefined pipelines over a directory of input tables: functions of ``(spark, data_dir)`` that return a DataFrame.

A plan passes the input tables to a report or a job. Job output is written to a new directory under
``spark.checkpoint.dir``; call the job directly to choose the location. If a plan can be expressed in
plain SQL, ``sql/<name>.sql`` holds the equivalent DuckDB query, and the tests compare the two results.
"""

from importlib import resources


def expected_sql(plan_name: str) -> str:
    """Return the plan's reference DuckDB query, which reads views named after the input tables."""
    sql_dir = resources.files(__package__) / "sql"
    shared_sql, query = (
        (sql_dir / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("shared_terms", plan_name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query})"
