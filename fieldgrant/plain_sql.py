"""Reference queries in plain SQL (DuckDB dialect) that compute each job's result from its inputs.

The queries live in a `sql` directory next to the jobs. They favor clarity over scalability, and
the tests compare each job's output against its query. Two kinds of macro keep them short:
`$name(column, ...)` expands an entry in `SQL_MACROS`, and `$name` includes `sources/sql/name.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"

SQL_MACROS = {
    "trim": r"regexp_replace({0}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')",
    "text": "nullif($trim({0}), '')",
    "tidy": "nullif(nullif(upper($text({0})), 'NAN'), 'NONE')",
    "numeral": r"nullif(regexp_extract($trim({0}), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')",
    "double": "try_cast($numeral({0}) AS DOUBLE)",
    "int": "try_cast(trunc($double({0})) AS INTEGER)",
    "decimal": """try_cast(round(CASE WHEN $double({0}) = 0 THEN 0
        ELSE try_cast($numeral({0}) AS DECIMAL(38, 20)) END, {2}) AS DECIMAL({1}, {2}))""",
    # Parse a date as Y-M-D, falling back to the two slash-separated formats in order.
    "date": r"""CASE WHEN regexp_full_match($trim({0}), '\d\d\d\d-\d\d?-\d\d?|\d\d?/\d\d?/\d\d\d\d')
        AND {0} NOT LIKE '%0000%'
        THEN try_strptime($trim({0}), ['%Y-%m-%d', {1}, {2}])::DATE END""",
    "month_first": "$date({0}, '%m/%d/%Y', '%d/%m/%Y')",
    "day_first": "$date({0}, '%d/%m/%Y', '%m/%d/%Y')",
    "luhn": """list_sum([
        d * (1 + i % 2) - CASE WHEN d * (1 + i % 2) > 9 THEN 9 ELSE 0 END
        FOR d, i IN [ascii(c) - 48 FOR c IN string_split({0}, '')]]) % 10 = 0""",
    # Divide and round half away from zero to two decimal places, using integer arithmetic.
    "cents": """((sign({0}) * sign({1}) * ((abs({0} * 100)::HUGEINT * 200 + abs({1} * 100)::HUGEINT)
        // nullif(abs({1} * 100)::HUGEINT * 2, 0)))::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2)""",
}

_MACRO_PATTERN = re.compile(r"\$([a-z_]+)(?:\(([^()]*)\))?")


def _sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def has_plain_sql(job: Callable) -> bool:
    """Return whether the job has a reference query, covering at least its non-generated columns."""
    return _sql_path(job).exists()


def load_plain_sql(job: Callable) -> str:
    """Load the job's reference query with all macros expanded."""
    return _expand_macros(_sql_path(job).read_text(encoding="utf-8"))


def _expand_macros(sql: str) -> str:
    def expand(match: re.Match) -> str:
        name, arguments = match.groups()
        if arguments is None:
            return _expand_macros(
                (SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            )
        return _expand_macros(
            SQL_MACROS[name].format(*map(str.strip, arguments.split(",")))
        )

    return _MACRO_PATTERN.sub(expand, sql)
