"""Helpers shared by the tests: data folders and reference SQL runs."""

from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "franchise"
TABLES = ["revision", "page", "actor", "account", "user_groups", "group_terms", "history_lines", "counter_log", "log_files"]


def data_dirs(root: Path, names=("sf0.001", "sf0.01", "odd")) -> list[str]:
    return [str(root / n) for n in names if (root / n / "revision.parquet").exists()]


def run_sql(relative: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute((PACKAGE / relative).read_text()).fetchall()


def normalize(rows, digits: int = 6) -> list[tuple]:
    def cell(v):
        if isinstance(v, float):
            return round(v, digits)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)
