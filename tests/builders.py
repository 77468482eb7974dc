"""Small landed tables built inside tests.

All names, codes and figures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from dailypanel.schemas import (
    CASE_FEED_FIELDS,
    CASE_LANDED_SCHEMA,
    LOOKUP_SCHEMA,
    VACCINATION_FEED_FIELDS,
    VACCINATION_LANDED_SCHEMA,
)

LOADED = dt.datetime(2025, 1, 1)


def case_rows(spark, rows: list[dict]):
    """Landed case rows; unspecified fields are NULL, continent defaults to Asia."""
    out = []
    for r in rows:
        r = {"continent": "Asia", "location": "Testland", "loaded_at": LOADED, **r}
        out.append(tuple(str(r[f]) if r.get(f) is not None else None for f in CASE_FEED_FIELDS) + (r["loaded_at"],))
    return spark.createDataFrame(out, CASE_LANDED_SCHEMA)


def vaccination_rows(spark, rows: list[dict]):
    out = []
    for r in rows:
        r = {"location": "Testland", "loaded_at": LOADED, **r}
        out.append(
            tuple(str(r[f]) if r.get(f) is not None else None for f in VACCINATION_FEED_FIELDS) + (r["loaded_at"],)
        )
    return spark.createDataFrame(out, VACCINATION_LANDED_SCHEMA)


def lookup_rows(spark, rows: list[dict]):
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in LOOKUP_SCHEMA.fields) for r in rows], LOOKUP_SCHEMA
    )


def days(start: str, values: list, code: str = "AAA", field: str = "new_cases", **extra) -> list[dict]:
    """One row per consecutive day from ``start`` with ``field`` set to each value."""
    first = dt.date.fromisoformat(start)
    return [
        {"iso_code": code, "report_date": (first + dt.timedelta(days=i)).isoformat(), field: v, **extra}
        for i, v in enumerate(values)
    ]
