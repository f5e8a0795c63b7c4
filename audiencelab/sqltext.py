"""Expected-result SQL kept beside the jobs it describes.

Some jobs ship a plain SQL statement of what they return, written against
the raw source tables (``customers``, ``product_events``, ...). The
statements are independent of the Spark code and serve as executable
specifications: the tests run them on an embedded SQL engine over the same
tables and compare. Parameters appear as ``${name}`` placeholders.
"""

from __future__ import annotations

import datetime as dt
import string
from importlib import resources

from audiencelab.functions.time import DEFAULT_AS_OF_DATE, parse_anchor


def sql_timestamp(value: str | dt.date | dt.datetime) -> str:
    return f"TIMESTAMP '{parse_anchor(value):%Y-%m-%d %H:%M:%S}'"


def sql_date(value: str | dt.date | dt.datetime) -> str:
    return f"DATE '{parse_anchor(value):%Y-%m-%d}'"


def expected_sql(package: str, name: str, **params: str) -> str:
    """The statement ``<name>.sql`` of ``package`` with placeholders filled.

    ``as_of``, ``now``, ``d1`` and ``d2`` accept dates or timestamps and are
    rendered as SQL literals (plus a ``<name>_date`` date literal each);
    ``as_of`` and ``d2`` default to the default anchor date and ``d1`` to the
    month end before it.
    """
    values = {"as_of": DEFAULT_AS_OF_DATE, "d1": "2025-05-31", "d2": DEFAULT_AS_OF_DATE}
    values.update(params)
    rendered = {}
    for key, value in values.items():
        if key in ("as_of", "now", "d1", "d2"):
            rendered[key] = sql_timestamp(value)
            rendered[f"{key}_date"] = sql_date(value)
        else:
            rendered[key] = str(value)
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return string.Template(text).safe_substitute(rendered)


def available_sql(package: str) -> list[str]:
    """Names of the expected-result statements shipped in ``package``."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
