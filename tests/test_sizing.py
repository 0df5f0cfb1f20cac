"""Test that job parallelism scales with input size without changing results or the caller's session."""

from flightlake.plans.models.arrival_delay import predict_arrival_delay
from flightlake.plans.sizing import get_sized_session
from tests.support.tables import make_flight, write_inputs

PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT = "spark.sql.files.maxPartitionBytes"


def test_shuffle_partitions_scale_with_input_in_isolated_session(spark):
    original_conf = spark.conf.get(PARTITIONS), spark.conf.get(SPLIT)
    sessions = [get_sized_session(spark, size_gib * 2**30) for size_gib in (1, 6)]
    assert [int(session.conf.get(PARTITIONS)) for session in sessions] == [256, 6 * 256]
    assert {int(session.conf.get(SPLIT)) for session in sessions} == {16 * 2**20}
    assert (spark.conf.get(PARTITIONS), spark.conf.get(SPLIT)) == original_conf
    assert get_sized_session(spark, 2**20) is spark


def test_arrival_delay_prediction_scales_partitions_with_table_size(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        "flightlake.plans.sizing._stored_bytes",
        lambda _, path: path.startswith(data_dir) * 2**23,
    )
    write_inputs(
        data_dir,
        flights=[make_flight(1, "2025-05-01 10:00:00", left="2025-05-01 10:20:00")],
    )
    predictions = predict_arrival_delay(spark, data_dir)
    assert int(predictions.sparkSession.conf.get(PARTITIONS)) > int(
        spark.conf.get(PARTITIONS)
    )
    assert [(row.id, round(row.predicted_delay)) for row in predictions.collect()] == [
        (1, 20)
    ]
