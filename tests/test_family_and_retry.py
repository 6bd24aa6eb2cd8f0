"""Tables replaced as one unit, and refused rows that are tried again."""

from __future__ import annotations

import pytest

from ferry.loads.family import reference_levels, replace_family
from ferry.loads.warehouse import Warehouse
from ferry.operators.ledger import latest_jobs
from ferry.spec import Catalog
from tests.test_transfer import decl, row, setup

SHOPS = decl("shops", ("shop", "BIGINT"), ("size", "INT", {"check": "size >= 0"}))
SALES = decl("sales", ("sale", "BIGINT"), ("shop", "BIGINT", {"ref_table": "shops", "ref_column": "shop"}))
FAMILY = [row("sales", "sales"), row("shops", "shops")]


def tables(spark, sizes, sales):
    return {"shops": spark.createDataFrame(sizes, "shop BIGINT, size INT"),
            "sales": spark.createDataFrame(sales, "sale BIGINT, shop BIGINT")}


def held(transfer, table):
    return sorted(tuple(r) for r in transfer.warehouse.read_target(table.name, table).collect())


def test_failed_family_leaves_every_target_as_it_was(spark, folder, monkeypatch):
    tr = setup(spark, folder, tables(spark, [(1, 5)], [(1, 1)]), [SHOPS, SALES])
    replace_family(tr, FAMILY)
    for name, df in tables(spark, [(7, 5)], [(7, 7)]).items():
        df.write.mode("overwrite").parquet(f"{folder}/src/{name}.parquet")
    write = Warehouse.write_loads

    def crash(self, name, *args, **kwargs):
        if name == "sales":
            raise OSError("lost")
        write(self, name, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write_loads", crash)
    with pytest.raises(OSError, match="lost"):
        replace_family(tr, FAMILY)
    assert (held(tr, SHOPS), held(tr, SALES)) == ([(1, 5)], [(1, 1)])
    monkeypatch.setattr(Warehouse, "write_loads", write)
    replace_family(tr, FAMILY)
    assert (held(tr, SHOPS), held(tr, SALES)) == ([(7, 5)], [(7, 7)])


def test_circular_references_are_an_error():
    a = decl("a", ("x", "BIGINT", {"ref_table": "b"}))
    b = decl("b", ("x", "BIGINT", {"ref_table": "a"}))
    with pytest.raises(ValueError, match="circle"):
        reference_levels(Catalog({"a": a, "b": b}), ["a", "b"])
