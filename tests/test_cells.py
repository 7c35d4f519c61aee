import random

from pyspark.sql import functions as F

from eventflow.operators import cells as C
from tests.conftest import rows

MUT = "mutation_id long, row_key string, family string, qualifier string, kind string, value binary, version long"


def test_put_get_scan_delete(spark):
    cells = C.cells_create(spark)
    puts = spark.createDataFrame([(1, "id001", "basic", "name", "put", bytearray(b"honest"), 1)], MUT)
    cells = C.cells_put(cells, puts)
    keys = spark.createDataFrame([("id001",), ("id002",)], "row_key string")
    assert sorted(rows(C.cells_get(cells, keys, "basic", "name")), key=str) == [("id001", "honest"), ("id002", None)]
    assert rows(C.cells_scan(cells, "basic", "name")) == [("id001", "honest")]
    gone = C.cells_delete(cells, spark.createDataFrame([("id001", "basic", "name")], "row_key string, family string, "
                                                                                     "qualifier string"))
    assert gone.count() == 0


def replay(muts):
    table = {}
    for mid, rk, fam, q, kind, val, ver in sorted(muts):
        cell = (rk, fam, q)
        if kind == "delete":
            table.pop(cell, None)
        elif cell not in table or ver >= table[cell][1]:
            table[cell] = (val, ver)
    return {c: (bytes(v), ver) for c, (v, ver) in table.items()}


def test_mutation_log_matches_replay(spark):
    rnd = random.Random(9)
    muts = []
    for i in range(500):
        cell = (rnd.choice(["r1", "r2", "hot"]), rnd.choice(["basic", "stats"]), rnd.choice(["name", "", "city"]))
        kind = "delete" if rnd.random() < 0.15 else "put"
        val = None if kind == "delete" else bytearray(rnd.choice([b"", b"x", b"\xff\x00", b"long" * 10]))
        muts.append((i, *cell, kind, val, rnd.randint(1, 30)))
    df = spark.createDataFrame(muts, MUT)
    got = {(r.row_key, r.family, r.qualifier): (bytes(r.value), r.version)
           for r in C.cells_apply(C.cells_create(spark), df).collect()}
    assert got == replay(muts)


def test_unknown_families_are_rejected(spark):
    df = spark.createDataFrame([(1, "r", "Basic", "name", "put", bytearray(b"x"), 1),
                                (2, "r", "basic", "name", "put", bytearray(b"y"), 1)], MUT)
    ok, bad = C.split_mutations(df, ["basic", "stats"])
    assert ok.count() == 1 and rows(bad, "family", "reason") == [("Basic", "unknown family")]
    pivot = C.cells_pivot(C.cells_apply(C.cells_create(spark), ok), "basic", ["name", "city"])
    assert rows(pivot) == [("r", "y", None)]
    assert df.where(F.col("kind") == "put").count() == 2
