import pyarrow as pa
from pyspark.sql import functions as F

from placelake.geometry.repair import parse_geometry


def test_arrow_batch_size_is_bounded_for_large_geometries(spark):
    @F.arrow_udf("long")
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch))

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    ring = ",".join(f"{x} {x % 2 + 1}" for x in range(2_000))
    wkt = F.concat(
        F.lit(f"POLYGON((0 0,{ring},"),
        (F.col("id") + 2_000).cast("string"),
        F.lit(" 0,0 0))"),
    )
    parsed_df = parse_geometry(
        spark.range(300, numPartitions=1).select(wkt.alias("geometry")), validated=True
    )
    assert 1 << 20 < parsed_df.agg(F.max(get_batch_bytes("shape"))).first()[0] < 5 << 20
