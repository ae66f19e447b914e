"""Test that an imputed table's segments are built in bounded-size tasks and rebuilt only where rows change."""

from pyspark.sql.functions import lit, spark_partition_id

from wardlight import limits
from wardlight.plans import corrections
from wardlight.schema import MEASURES


def test_segment_grouping_is_partitioned_and_incremental(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    partition_sizes = []
    original_segments_of = corrections._segments_of
    session.conf.set(limits.WINDOW_CELLS.setting, 5_000)

    def record_partition_sizes(df):
        partition_sizes.append(
            [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_segments_of(df)

    monkeypatch.setattr(corrections, "_segments_of", record_partition_sizes)
    key_exprs = "id AS row_id", "id DIV 20 AS paciente", "int(id % 20 DIV 2) AS iculos"
    hours_df = session.range(0, 2_000, 1, 1).selectExpr(
        *key_exprs, *(f"1D AS {c}" for c in MEASURES)
    )
    table = corrections.FilledSeriesTable(session, str(tmp_path))
    table.apply(hours_df)
    assert sum(partition_sizes[0]) == 2_000 and max(partition_sizes[0]) < 250
    table.apply(hours_df.filter("row_id = 5").withColumn("hr", lit(3.0)))
    assert sum(partition_sizes[-1]) == 2
    assert table.read().selectExpr("count(*)", "sum(hr)").first() == (2_000, 2_002)
