"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the same result as the job ``<name>``
over tables registered as views under their table names. The SQL is written
independently of the Spark plans (usually join-first or window-based where
the Spark job aggregates first) so the two can check each other.
"""

from importlib import resources


SUMMARY_PLACEHOLDER = "{{summary}}"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Text of the reference SQL for job ``name``.

    Files over the conversation summary use it as a subquery, written once
    in ``conversation_summary.sql`` and put in place of ``{{summary}}``.
    """
    text = _read(name)
    if SUMMARY_PLACEHOLDER in text:
        summary = "\n".join(
            line for line in _read("conversation_summary").splitlines() if not line.startswith("--")
        )
        text = text.replace(SUMMARY_PLACEHOLDER, summary)
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
