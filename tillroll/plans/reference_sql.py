"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``.sql`` file beside an operator module states in DuckDB's dialect what one
job returns, over the raw tables registered as views under their own names
(``invoice_lines``, ``line_exports``, ``product_master``).  Derived inputs that
several statements share (classified lines, clean lines, fact rows, the customer mart as of 2025-01-01) are
prepended as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Shared derived inputs, in dependency order: (name, file).
SHARED_VIEWS = [
    ("line_reasons", "line_reasons.sql"),
    ("clean_lines", "clean_lines.sql"),
    ("fact_rows", "fact_rows.sql"),
    ("customer_rfm", "customer_rfm.sql"),
]


def sql_text(file_name: str, package: str = "tillroll.operators") -> str:
    """A SQL file's statement without comment lines or a trailing semicolon."""
    text = resources.files(package).joinpath(file_name).read_text()
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(file_name: str, package: str = "tillroll.operators") -> str:
    """The statement of ``file_name`` with the shared derived inputs as leading CTEs."""
    body = sql_text(file_name, package)
    ctes = ",\n".join(f"{name} AS (\n{sql_text(f)}\n)" for name, f in SHARED_VIEWS)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
