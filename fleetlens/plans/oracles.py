"""Reference SQL (DuckDB) for queries whose result SQL can state directly.

Each ``sql/<query>.sql`` file holds a naive formulation of one query over the raw
tables (registered as views under their own names): brute-force range joins,
plain windows and aggregates. The files continue the typed-table ``WITH`` list
of ``sql/typed_tables.sql``; files marked ``-- uses: routing`` also continue the
routing CTEs of ``sql/routing_stops.sql``; files marked ``-- uses: decoded payloads``
get the decoded weather responses as the CTE ``decoded``, and a line
``-- uses query: <file> as <name>`` adds another reference query as a CTE. Tests compare each
Spark job with its file.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
_SHARED = {"typed_tables.sql", "routing_stops.sql"}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
        return f.read()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _query_ctes(body: str, seen: set[str]) -> list[str]:
    """CTEs for the reference queries a body names with ``-- uses query: <file> as <name>``, dependencies first."""
    out = []
    for name, cte in re.findall(r"-- uses query: (\w+) as (\w+)", body):
        if cte in seen:
            continue
        seen.add(cte)
        raw = _read(f"{name}.sql")
        out.extend(_query_ctes(raw, seen))
        inner = _strip_comments(raw)
        out.append(f"{cte} AS ({inner})" if inner.upper().startswith("SELECT") else f"{cte} AS (WITH {inner})")
    return out


def compose(body: str) -> str:
    """A complete DuckDB query: typed CTEs, optional routing CTEs, then the body."""
    parts = [_strip_comments(_read("typed_tables.sql"))]
    if "-- uses: routing" in body:
        parts.append(_strip_comments(_read("routing_stops.sql")))
    if "-- uses: decoded payloads" in body:
        decode = _strip_comments(_read("decode_weather_payloads.sql"))
        parts.append(f"decoded AS (WITH {decode})")
    parts.extend(_query_ctes(body, set()))
    text = _strip_comments(body)
    head = ",\n".join(parts)
    if text.upper().startswith("SELECT"):
        return head + "\n" + text
    return head + ",\n" + text


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql") and f not in _SHARED:
            out[f[:-4]] = compose(_read(f))
    for name in ["routes", "route_stops", "traffic_segments", "weather_observations"]:
        out[f"typed_{name}"] = compose(f"SELECT * FROM t_{name}")
    out["typed_delay_stats"] = compose("SELECT * FROM t_historical_delay_stats")
    return out
