"""Runnable queries and jobs: each reads the bank tables from a folder and
returns (and, for jobs, writes) its result.  Every function here takes
``(spark, data_dir)``."""

import os as _os
import re as _re

_HERE = _os.path.dirname(__file__)


def expected_sql(name: str) -> str:
    """Independent SQL statement of what query ``name`` returns, written for
    DuckDB over the bank tables registered as views under their own names.
    It spells the semantics out literally (for example one row per calendar
    day) and serves as an executable specification in tests.  A line
    ``-- @include other`` stands for the whole statement ``other.sql``, so a
    statement can use another query's result as a subquery, and
    ``-- @include other trans=t`` for the same statement over table ``t``."""
    with open(_os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    out = []
    for line in lines:
        if line.strip().startswith("-- @include "):
            # "-- @include other table=replacement" also reads ``replacement``
            # wherever ``other`` reads ``table``.
            name, *renames = line.strip()[len("-- @include "):].split()
            text = expected_sql(name)
            for rename in renames:
                table, replacement = rename.split("=")
                text = _re.sub(rf"\bFROM {table}\b", f"FROM {replacement}", text)
            out.append(text)
        else:
            out.append(line)
    return "\n".join(out) + "\n"


def has_expected_sql(name: str) -> bool:
    return _os.path.exists(_os.path.join(_HERE, f"{name}.sql"))
