"""SQL text for the cleaning rules, shared by the reference queries of the jobs."""

from __future__ import annotations

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def damage(c: str = "notRepairedDamage") -> str:
    """Text flag to number: placeholders and non-decimal text give NULL."""
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def date_text(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{8}}') THEN CAST({c} AS VARCHAR) END)"


def date(c: str) -> str:
    return f"(try_strptime({date_text(c)}, '%Y%m%d')::DATE)"


def year(c: str) -> str:
    return f"TRY_CAST(substr({date_text(c)}, 1, 4) AS INTEGER)"


def month(c: str) -> str:
    return f"TRY_CAST(substr({date_text(c)}, 5, 2) AS INTEGER)"


def age_days(reg: str = "regDate", creat: str = "creatDate") -> str:
    return f"(date_diff('day', {date(reg)}, {date(creat)})::INTEGER)"


def age_year(reg: str = "regDate", creat: str = "creatDate") -> str:
    return f"(floor({age_days(reg, creat)} / 365)::INTEGER)"


def power_step(c: str = "power") -> str:
    return f"(CASE WHEN {c} = 0 THEN NULL WHEN {c} > 600 THEN 600 ELSE {c} END::DOUBLE)"


def clean_power(table: str, c: str = "power") -> str:
    """Cleaned power of each row of ``table``: its own interpolated median fills unknowns."""
    return (f"coalesce({power_step(c)}, (SELECT quantile_cont({power_step(c)}, 0.5) FROM {table}))")


def mode(table: str, c: str) -> str:
    return (f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


def model() -> str:
    return "(CASE WHEN model = 0 THEN NULL ELSE model END)"
