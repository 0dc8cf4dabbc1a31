"""Reference implementations of the jobs in plain DuckDB SQL.

The queries in ``sql/`` favour clarity over efficiency, using all-pairs joins instead of sweep-line
algorithms and sorting instead of counting. Tests compare each job with the file of the same name.
The queries expect a view for each table in the dataset and may use the shared CTEs below.
"""

import re
from importlib.resources import files

_SQL_DIR = files("airside.plans") / "sql"

# CTE name -> (file in sql/shared, source table). Later CTEs may depend on earlier ones.
_SHARED_CTES = {
    "split_lines": ("split_lines", "flight_lines"),
    "judged_lines": ("judged_lines", "split_lines"),
    "delivered": ("delivered", "judged_lines"),
    "messages": ("messages", "flight_feed"),
    "winners": ("winners", "flight_amendments"),
    "timed_flights": ("timed", "flights"),
    "timed_delivered": ("timed", "delivered"),
    "timed_messages": ("timed", "messages"),
    "timed_winners": ("timed", "winners"),
    "flight_pairs": ("pairs", "timed_flights"),
    "delivered_pairs": ("pairs", "timed_delivered"),
    "utc_flights": ("utc", "timed_flights"),
    "flown_legs": ("flown_legs", "timed_flights"),
    "exported_flights": ("exported", "flights"),
}


def has_reference_sql(job_name: str) -> bool:
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def build_reference_sql(job_name: str) -> str:
    """Build a self-contained query for the job, including the shared CTEs it depends on."""
    statement = f"SELECT * FROM (\n{(_SQL_DIR / f'{job_name}.sql').read_text()})"
    ctes: list[str] = []
    for cte_name, (file, source) in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b{cte_name}\b", " ".join([statement, *ctes])):
            body = (
                (_SQL_DIR / "shared" / f"{file}.sql")
                .read_text()
                .replace("$source", source)
            )
            ctes.insert(0, f"{cte_name} AS (\n{body})")
    return f"WITH {', '.join(ctes)}\n{statement}" if ctes else statement
