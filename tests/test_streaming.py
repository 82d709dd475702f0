"""Tests for streaming jobs with incrementally arriving input and mid-batch failures."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from neighborframe.catalog import JOBS
from neighborframe.operators.search import NeighborIndex
from neighborframe.sources.folders import Folder
from neighborframe.sources.partitions import PartitionedTable
from neighborframe.sources.tables import BATCH_BYTES_SETTING
from neighborframe.streaming import history, ingest, scoring, training
from tests.helpers import (
    collect_neighbor_lists,
    physical_plan,
    reference_knn,
    settings,
    vectors,
)
from tests.odd_tables import HEADER, make_edge_case_tables, write_table, write_tables
from tests.statements import STATEMENTS, assert_matches_sql

STREAMED_TABLES = {
    "stream_daily_metrics": ["score_log"],
    "stream_feed_scoring": ["assay_feed"],
    "stream_late_grade_join": ["assay_feed", "taster_grades"],
    "stream_lines_ingest": ["white_lines"],
    "stream_neighbor_updates": ["wine_samples"],
    "stream_range_alerts": ["assay_feed"],
    "stream_running_ranges": ["assay_feed"],
    "stream_test_then_train": ["wine_samples"],
}
ID_ORDERED_JOBS = ("stream_test_then_train",)


def deliveries(input_dir, streamed_tables, order=None):
    """Write static tables in full, then streamed tables in halves, yielding the path after each."""
    tables = make_edge_case_tables()
    write_tables(
        input_dir,
        {name: rows for name, rows in tables.items() if name not in streamed_tables},
    )
    for half in (0, 1):
        for name in streamed_tables:
            rows = sorted(tables[name], key=order) if order else tables[name]
            batch_rows = rows[len(rows) // 2 :] if half else rows[: len(rows) // 2]
            # Write to a hidden file and rename it so a running stream never reads a partial file.
            temp_path = input_dir / f"{name}.parquet" / f"_{half}.parquet"
            write_table(temp_path, name, batch_rows)
            temp_path.rename(temp_path.with_name(f"{half}.parquet"))
        yield str(input_dir)


def patch_crash_after_write():
    original_write = Folder.write

    def write_then_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("the machine went away")

    return mock.patch.object(Folder, "write", write_then_crash)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_is_exactly_once_across_restarts(
    spark, tmp_path, output, monkeypatch, name
):
    monkeypatch.setattr(training, "FIRST_SPAN_ROWS", 8)
    order = (lambda row: row[0]) if name in ID_ORDERED_JOBS else None
    input_batches = deliveries(tmp_path / "tables", STREAMED_TABLES[name], order)
    JOBS[name](spark, next(input_batches), output.path)
    input_dir = next(input_batches)
    with patch_crash_after_write(), pytest.raises(
        StreamingQueryException, match="went away"
    ):
        JOBS[name](spark, input_dir, output.path)
    assert_matches_sql(
        JOBS[name](spark, input_dir, output.path).toArrow(), STATEMENTS[name], input_dir
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, output):
    name = "stream_range_alerts"
    *_, input_dir = deliveries(tmp_path / "tables", STREAMED_TABLES[name])
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        result_df = JOBS[name](spark, input_dir, output.path)
    assert len((output / "alerts").versions()) == 2
    assert_matches_sql(result_df.toArrow(), STATEMENTS[name], input_dir)


def test_local_session_defaults_to_one_state_store_per_core(spark, odd_dir, output):
    partitions_key = "spark.sql.shuffle.partitions"
    with settings(spark, {partitions_key: None}):
        JOBS["stream_running_ranges"](spark, odd_dir, output.path)
        assert spark.conf.get(partitions_key, None) is None
    state_dirs = Path(output.path, "progress/state/0").glob("[0-9]*")
    assert len(list(state_dirs)) == spark.sparkContext.defaultParallelism


def test_every_assay_is_either_scored_or_quarantined(spark, odd_dir, output):
    scored_df = JOBS["stream_feed_scoring"](spark, odd_dir, output.path)
    quarantined_df = (output / "quarantine").read_parts()
    assert {row.status for row in quarantined_df.collect()} == {"invalid", "no_model"}
    all_ids_df = scored_df.select("assay_id").union(quarantined_df.select("assay_id"))
    assert_matches_sql(
        all_ids_df.toArrow(), "SELECT DISTINCT assay_id FROM assay_feed", odd_dir
    )


def test_training_fails_on_out_of_order_sample(spark, tmp_path, output):
    input_batches = deliveries(
        tmp_path / "tables", ["wine_samples"], order=lambda row: -row[0]
    )
    training.stream_test_then_train(spark, next(input_batches), output.path)
    with pytest.raises(StreamingQueryException, match="arrived after row"):
        training.stream_test_then_train(spark, next(input_batches), output.path)


def test_no_line_is_lost_if_the_header_arrives_last(spark, tmp_path, output):
    for input_dir in deliveries(
        tmp_path / "tables", ["white_lines"], order=lambda row: -row[0]
    ):
        valid_df = ingest.stream_lines_ingest(spark, input_dir, output.path)
    assert_matches_sql(valid_df.toArrow(), STATEMENTS["stream_lines_ingest"], input_dir)
    stored_df = valid_df.select("line_no").union(
        (output / "quarantine").read_parts().select("line_no")
    )
    lines = dict(make_edge_case_tables()["white_lines"])
    assert {
        lines[n] for n in lines.keys() - {row.line_no for row in stored_df.collect()}
    } == {HEADER}
    with pytest.raises(ValueError, match="holds results for"):
        ingest.stream_lines_ingest(
            spark, input_dir, output.path, header="another;header"
        )


def test_training_handles_backlog_of_interleaved_files(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(training, "STEP_ROWS", 70)
    monkeypatch.setattr(history, "ROWS_PER_REGION", 20)
    name = "stream_test_then_train"
    *_, input_dir = deliveries(tmp_path / "tables", ["wine_samples"])
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        result_df = JOBS[name](spark, input_dir, output.path)
    assert [
        len((output / table).versions()) for table in ("arrived", "predictions")
    ] == [2, 3]
    assert_matches_sql(result_df.toArrow(), STATEMENTS[name], input_dir)


def spy_on_partition_reads():
    return mock.patch.object(
        PartitionedTable, "read", autospec=True, side_effect=PartitionedTable.read
    )


def test_history_lookup_for_new_sample_prunes_region_partitions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(history, "ROWS_PER_REGION", 50)
    points = np.random.default_rng(0).random((2000, 2))
    existing_df = vectors(spark, points)
    new_df = vectors(spark, [[0.3, 0.6]])
    training_history = history.TrainingHistory.open(output, existing_df, 2)
    training_history.append(existing_df, 0, {})
    with spy_on_partition_reads() as read_spy:
        neighbors_df = training_history.improve(
            NeighborIndex(new_df.limit(0)).nearest(new_df, 5), 5
        )
    assert collect_neighbor_lists(neighbors_df) == {
        0: reference_knn([0.3, 0.6], points, range(2000), 5)
    }
    assert len(list(Path(output.path, "rows").glob("region=*"))) > 20
    assert sum(len(call.args[1]) for call in read_spy.call_args_list) <= 4


def test_late_grade_reads_three_weekly_prediction_partitions(spark, tmp_path, output):
    *_, input_dir = deliveries(tmp_path / "tables", ["taster_grades"])
    joined_df = scoring.stream_late_grade_join(spark, input_dir, output.path)
    initial_count = joined_df.count()
    grade_id = joined_df.first().grade_id
    late_grade = next(
        (-1, *row[1:])
        for row in make_edge_case_tables()["taster_grades"]
        if row[0] == grade_id
    )
    write_table(
        Path(input_dir, "taster_grades.parquet/late.parquet"),
        "taster_grades",
        [late_grade],
    )
    with spy_on_partition_reads() as read_spy:
        assert (
            scoring.stream_late_grade_join(spark, input_dir, output.path).count()
            == initial_count + 1
        )
    assert [len(call.args[1]) for call in read_spy.call_args_list] == [3, 0]


def test_join_reads_only_files_written_by_earlier_batches(spark, tmp_path, output):
    name = "stream_late_grade_join"
    with mock.patch.object(
        Folder, "write", autospec=True, side_effect=Folder.write
    ) as write_spy:
        for input_dir in deliveries(tmp_path / "tables", STREAMED_TABLES[name]):
            result_df = JOBS[name](spark, input_dir, output.path)
    first_df, second_df = (call.args[1] for call in write_spy.call_args_list)
    assert not first_df.inputFiles() and physical_plan(first_df).count("Join") == 1
    assert {file.split("part=")[1][:9] for file in second_df.inputFiles()} == {
        "v00000000"
    }
    assert_matches_sql(result_df.toArrow(), STATEMENTS[name], input_dir)


def test_edge_case_rows_join_once_regardless_of_arrival_order(spark, tmp_path, output):
    noon = datetime(2024, 3, 6, 12)

    def make_assay(assay_id, event_time=noon, features=(1.0,) * 11):
        return (assay_id, 1, "red", event_time, noon, features, None)

    def make_grade(grade_id, assay_id, delay_hours=336, value=5):
        return (
            grade_id,
            assay_id,
            None,
            delay_hours and noon + timedelta(hours=delay_hours),
            value,
        )

    batches = [
        ([], []),
        (
            [make_assay(None), make_assay(3, None), make_assay(4, features=None)],
            [make_grade(1, 1), make_grade(2, None)],
        ),
        (
            [make_assay(1), make_assay(1), make_assay(2)],
            [make_grade(1, 1), make_grade(3, 1), make_grade(3, 1), make_grade(4, 3)],
        ),
        (
            [make_assay(1)],
            [
                make_grade(5, 2),
                make_grade(6, 4),
                make_grade(7, 1, None),
                make_grade(8, 1, 337),
            ],
        ),
    ]
    input_dir = write_tables(
        tmp_path / "tables", {"panel_wines": make_edge_case_tables()["panel_wines"]}
    )
    for batch_id, batch in enumerate(batches):
        for name, rows in zip(("assay_feed", "taster_grades"), batch):
            write_table(
                Path(input_dir, f"{name}.parquet/{batch_id}.parquet"), name, rows
            )
        joined_df = scoring.stream_late_grade_join(spark, input_dir, output.path)
    assert sorted(joined_df.select("grade_id", "assay_id").collect()) == [
        (1, 1),
        (3, 1),
        (5, 2),
    ]
