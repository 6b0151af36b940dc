"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<name>.sql`` file is one query over views named after the landed tables
(``order_log``, ``merchants``, ``consumers``, ...). Three shorthands are expanded on
loading, so every file spells the order-time rules the same way:

* ``INSTANT_US(col)`` - microseconds since the epoch of ISO-8601 order-time text, NULL
  when the text gives no instant (the same rules as :mod:`liftlens.functions.time`);
* ``WEEK_OF(col)``    - the UTC Monday date of an instant in microseconds;
* ``QUANTITY(col)``   - the usable top-level ``quantity`` of one JSON item element;
* ``EXACT(col)``      - a double as ``DECIMAL(38, 12)`` taken at its shortest decimal text;
* ``RATIO5(a, b)``    - ``a / b`` for an exact decimal ``a`` and a count ``b``, rounded half
  away from zero to 5 decimals in integer arithmetic, as a double; NULL when ``b`` is 0.
* ``-- include: name`` on its own line - the common table expressions of ``_name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _instant(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_ISO}') THEN epoch_us(try_cast("
        f"CASE WHEN regexp_matches({col}, '{_ZONE}') THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ)) END)"
    )


def _week(col: str) -> str:
    days = f"CAST(floor({col} / 86400000000.0) AS INTEGER)"
    return f"(DATE '1970-01-01' + ({days} - ((({days} + 3) % 7) + 7) % 7))"


def _quantity(col: str) -> str:
    text = f"trim(json_extract_string({col}, '$.quantity'), ' \t\r\n')"
    return (
        f"(CASE WHEN json_type({col}) = 'OBJECT' AND json_type({col}, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract({col}, '$.quantity') AS DOUBLE) "
        f"WHEN json_type({col}) = 'OBJECT' AND json_type({col}, '$.quantity') = 'VARCHAR' "
        f"AND regexp_full_match({text}, '{_DECIMAL}') THEN CAST({text} AS DOUBLE) END)"
    )


def _exact(col: str) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 12))"


def _ratio5(a: str, b: str) -> str:
    n = f"CAST({a} * 1000000000000 AS HUGEINT)"
    d = f"(CAST({b} AS HUGEINT) * 10000000)"
    q = f"((2 * abs({n}) + {d}) // (2 * {d}))"
    return f"(CASE WHEN {b} > 0 THEN sign({n}) * {q} / 100000.0 END)"


def _expand(sql: str) -> str:
    sql = re.sub(r"^-- include: (\w+)\s*$", lambda m: (_HERE / f"_{m.group(1)}.sql").read_text(), sql, flags=re.M)
    sql = re.sub(r"INSTANT_US\((\w+)\)", lambda m: _instant(m.group(1)), sql)
    sql = re.sub(r"WEEK_OF\((\w+)\)", lambda m: _week(m.group(1)), sql)
    sql = re.sub(r"QUANTITY\((\w+)\)", lambda m: _quantity(m.group(1)), sql)
    sql = re.sub(r"EXACT\((\w+)\)", lambda m: _exact(m.group(1)), sql)
    sql = re.sub(r"RATIO5\((\w+), (\w+)\)", lambda m: _ratio5(m.group(1), m.group(2)), sql)
    return sql


def load_sql(name: str) -> str:
    """The expanded DuckDB SQL of ``<name>.sql``."""
    return _expand((_HERE / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
