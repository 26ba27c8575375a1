"""Job entry points that take (spark, data_dir) and read their tables from that directory.

Jobs that write output use a new directory under `spark.checkpoint.dir`. To choose the directory
or any other setting, call the functions in `holdfast.plans` and `holdfast.streaming` instead.

`sql/` contains DuckDB reference SQL for many of the queries. The tests compare the results of the two.
"""

import re
from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """Load the named SQL statement, recursively replacing each `{{other}}` with that statement or fragment."""
    sql_dir = files(__name__) / "sql"
    sql_file = sql_dir / f"{name}.sql"
    template = (
        sql_file if sql_file.is_file() else sql_dir / "shared" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_expected_sql(match[1])})", template
    )
