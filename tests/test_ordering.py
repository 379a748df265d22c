import datetime as dt
import random

from pyspark.sql import functions as F

from auditspark.functions.ordering import pack, unpack_int


def test_packing_orders_like_the_tuple_and_unpacks(spark):
    rnd = random.Random(3)
    dates = [dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1),
             dt.datetime(2022, 3, 3), dt.datetime(2022, 3, 3, 0, 0, 0, 1)]
    ints = [-(2 ** 31), -1, 0, 1, 5, 2 ** 31 - 1]
    rows = [(rnd.choice(dates), rnd.choice(ints), rnd.choice(ints)) for _ in range(300)]
    df = spark.createDataFrame(rows, "d timestamp_ntz, a int, b int")
    got = df.select("d", "a", "b", pack("d", "a", "b").alias("p"),
                    unpack_int(pack("d", "a", "b"), 0, 2).alias("ua"),
                    unpack_int(pack("d", "a", "b"), 1, 2).alias("ub")).collect()
    assert all((r["ua"], r["ub"]) == (r["a"], r["b"]) for r in got)
    by_packed = sorted(got, key=lambda r: r["p"])
    assert [(r["d"], r["a"], r["b"]) for r in by_packed] == sorted((r["d"], r["a"], r["b"]) for r in got)
    best = df.agg(F.max(pack("d", "a", "b")).alias("p")).select(unpack_int("p", 0, 2), unpack_int("p", 1, 2)).first()
    top = max(rows)
    assert tuple(best) == (top[1], top[2])
