"""DuckDB reference queries for cross-checking job results on small datasets.

Each query is stored in the ``sql`` directory of its job's package. It expects the source tables as
views of the same name and may use the CTEs defined in ``layers/sql/star.sql``.
"""

from __future__ import annotations

from importlib.resources import files


def build_crosscheck_sql(package: str, name: str, past_day: int | None = None) -> str:
    """Render the reference query ``name`` from ``package``, including the star schema CTEs.

    If ``past_day`` is set, a snapshot of the star as of that day is also available under the ``past_`` prefix.
    """
    star_template = _read("lotline.layers", "star")
    star_ctes = [star_template.format(prefix="", arrived="true")]
    if past_day is not None:
        star_ctes.append(
            star_template.format(prefix="past_", arrived=f"extract_day <= {past_day:d}")
        )
    measures = {
        fragment: _read("lotline.measures", fragment)
        for fragment in ("line_measures", "batch_measures")
    }
    query = _read(package, name).format(
        **measures,
        star=star_ctes[0],
        assessed_orders=_read("lotline.quality", "assessed_orders"),
        load_report=_read("lotline.plans", "load_report").format(**measures),
    )
    return f"WITH {', '.join(star_ctes)}\nSELECT * FROM (\n{query}\n)"


def _read(package: str, name: str) -> str:
    return (
        files(package)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
