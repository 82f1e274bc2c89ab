"""Star rebuild and publication, and the incremental dimensions."""

from __future__ import annotations

import datetime as dt
import os
from quotestar import jobs
from quotestar.plans import  star
from quotestar.sources.tables import read_stage


def test_incremental_dimensions_equal_a_full_rebuild(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    incoming = jobs.assign_stage_ids(spark, root)
    both = read_stage(spark, root).unionByName(incoming.drop("source_path", "line_no"))
    for upsert, full in (
        (jobs.incremental_company_dimension, star.dim_company),
        (jobs.incremental_security_dimension, star.dim_security),
    ):
        got = sorted(tuple(r) for r in upsert(spark, root).collect())
        assert got == sorted(tuple(r) for r in full(both).collect())


def test_rebuild_counts_agree_with_the_key_audits(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    as_of = dt.date(2024, 12, 31)
    result = {r.table_name: r.violations for r in jobs.rebuild_star_schema(spark, root, as_of=as_of, target=scratch).collect()}
    pk = {r.table_name: r["count"] for r in jobs.primary_key_violations(spark, root, as_of=as_of).groupBy("table_name").count().collect()}
    fk = jobs.foreign_key_violations(spark, root, as_of=as_of).count()
    for table in ("dim_calendar", "dim_tipo_mercado", "dim_empresas", "dim_papeis", "dim_cod_bdi"):
        assert result[table] == pk.get(table, 0)
    assert result["fato_pregao"] == fk + pk.get("fato_pregao", 0)
