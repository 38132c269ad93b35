"""Test output tables, folder I/O, the class list reader and JDBC reads and writes."""

from pathlib import Path

import pytest

from roadtally.analytics.reports import count_over_limit
from roadtally.cluster import BROADCAST_ROWS
from roadtally.sources.database import Database, append_records, read_records
from roadtally.sources.folders import load_content, read_folder, write_folder
from roadtally.sources.inputs import read_class_list
from roadtally.sources.scopes import KeyScope
from roadtally.sources.tables import AppendTable, SnapshotTable, KeyedTable, read_output
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    list_files,
    explain_plan,
    collect_rows,
    table,
)


def test_batch_append_is_idempotent_and_atomic(spark, output):
    append_table = AppendTable(spark, output, "id bigint")
    assert collect_rows(append_table.read()) == []
    assert [
        append_table.append(spark.range(3), batch=5),
        append_table.append(spark.range(9), batch=5),
    ] == [3, 0]

    files_before = list_files(output)
    with pytest.raises(Exception, match="bad row"):
        append_table.append(
            spark.range(0, 80, 1, 8).selectExpr(
                "if(id = 79, raise_error('bad row'), id) AS id"
            )
        )
    assert append_table.batches() == [5] and files_before <= list_files(output)

    assert append_table.append_unseen(spark.range(5), ["id"]) == 2
    assert_same_rows(
        spark.read.parquet(output), [(0, 5), (1, 5), (2, 5), (3, 6), (4, 6)]
    )


def test_snapshot_table_reads_latest_snapshot_even_if_empty(spark, output):
    snapshot_table = SnapshotTable(spark, output, "id bigint")
    for n_rows in (3, 1, 0):
        snapshot_table.publish(spark.range(n_rows))
        assert snapshot_table.read().count() == n_rows
    assert snapshot_table.superseded() == [
        snapshot_table.location(0),
        snapshot_table.location(1),
    ]


@pytest.mark.parametrize("compact_after", [64, 2])
def test_keyed_table_updates_deletes_and_reinserts_rows(spark, output, compact_after):
    schema = "day int, name string, value int"
    keyed_table = KeyedTable(spark, output, schema, ["day", "name"], compact_after)
    first_day_scope = KeyScope(spark.sql("SELECT 1 AS day"))

    def make_df(*rows):
        return spark.createDataFrame(list(rows), schema)

    keyed_table.upsert(make_df((1, "a", 1), (1, None, 2), (1, "b", None), (2, "a", 3)))
    assert (
        keyed_table.replace(first_day_scope, make_df((1, None, 5), (1, "b", None))) == 2
    )
    assert (
        keyed_table.replace(first_day_scope, make_df((1, None, 5), (1, "b", None))) == 0
    )
    keyed_table.upsert(make_df((1, "a", 7)))

    assert_same_rows(
        keyed_table.read(), [(1, "a", 7), (1, None, 5), (1, "b", None), (2, "a", 3)]
    )
    assert_same_rows(
        keyed_table.read(first_day_scope, before=2), [(1, None, 5), (1, "b", None)]
    )
    assert_same_rows(
        keyed_table.read(first_day_scope, before=1),
        [(1, "a", 1), (1, None, 2), (1, "b", None)],
    )


def test_key_scope_selects_exact_keys_and_pushes_down_range_filter(spark, output):
    spark.range(1000).selectExpr("nullif(id, 0) AS key").write.parquet(output)
    history = spark.read.parquet(output)

    def filter_by_keys(*keys):
        return KeyScope(
            spark.createDataFrame([(key,) for key in keys], "key bigint")
        ).pick(history)

    assert_same_rows(filter_by_keys(990, 995, 995, 2000), [(990,), (995,)])
    assert_same_rows(filter_by_keys(None, 7), [(None,), (7,)])
    assert (
        collect_rows(filter_by_keys(None)) == [(None,)]
        and collect_rows(filter_by_keys()) == []
    )
    plan = explain_plan(filter_by_keys(990, 992, 995))
    assert (
        "GreaterThanOrEqual(key,990), LessThanOrEqual(key,995)" in plan
        and "hashpartitioning" not in plan
    )


def test_key_scope_above_broadcast_limit_filters_without_shuffle(spark):
    history = spark.createDataFrame(
        [(key,) for key in (None, -1, 4, 4, 5, 10**7)], "id bigint"
    )
    assert_same_rows(KeyScope(spark.range(4, 7, 2)).narrow(history), [(4,), (4,)])
    assert collect_rows(KeyScope(spark.range(0)).narrow(history)) == []

    filtered = KeyScope(spark.range(BROADCAST_ROWS + 1)).narrow(history)
    assert "Exchange" not in explain_plan(filtered)
    assert_same_rows(filtered, [(4,), (4,), (5,)])


def test_late_arriving_keys_do_not_widen_ranges_to_full_history(spark):
    late_keys = [-(2**63), *range(0, 500_000, 50_000)]
    for keys, max_total_width in (
        ([*late_keys[1:], *range(999_000, 10**6, 3)], 1010),
        ([*late_keys, 2**63 - 1], 450_003),
    ):
        ranges = KeyScope(
            spark.createDataFrame([(key,) for key in [None, *keys]], "key bigint")
        ).ranges("key")
        assert all(any(low <= key <= high for low, high in ranges) for key in keys)
        assert sum(high - low + 1 for low, high in ranges) <= max_total_width


def test_append_table_with_keys_reads_compacted_files(spark, output):
    append_table = AppendTable(spark, output, "id bigint", ["id"], compact_after=2)
    for batch in range(3):
        append_table.append(spark.range(batch, batch + 1))
    assert not any("batch=0" in file for file in append_table.read().inputFiles())
    assert_same_rows(append_table.read(), read_output(spark, output))
    assert [
        df.count()
        for df in (
            append_table.read(),
            append_table.read(before=1),
            append_table.read(since=1),
        )
    ] == [3, 1, 2]


def test_new_rows_are_found_without_full_table_scan(spark, output):
    append_table = AppendTable(spark, output, "id bigint")
    append_table.append(spark.range(100))
    new_rows = append_table.unseen(spark.range(98, 102), ["id"])
    assert "GreaterThanOrEqual(id,98)" in explain_plan(new_rows)
    assert_same_rows(new_rows, [(100,), (101,)])


def test_files_upserted_by_name_are_read_without_shuffle(spark, output):
    schema = "name string, content binary"
    keyed_table = KeyedTable(spark, output, schema, ["name"])
    for files in ([("a", b"1"), ("b", b"1")], [("b", b"2"), ("c", b"2")]):
        keyed_table.upsert(spark.createDataFrame(files, schema))
    assert "hashpartitioning(name" not in explain_plan(keyed_table.read())
    assert_same_rows(keyed_table.read(), [("a", b"1"), ("b", b"2"), ("c", b"2")])


def test_read_output_reads_every_table_type_by_path(spark, output):
    schema = "id bigint, odd boolean"
    first_batch, second_batch = (
        spark.range(*bounds).selectExpr("id", "id % 2 = 1 AS odd")
        for bounds in ((0, 3), (2, 4))
    )
    append_table = AppendTable(spark, f"{output}/a", schema)
    snapshot_table = SnapshotTable(spark, f"{output}/e", schema)
    keyed_table = KeyedTable(
        spark, f"{output}/k", schema, ["id", "odd"], partition_by=["odd"]
    )
    for df in (first_batch, second_batch):
        append_table.append(df)
        snapshot_table.publish(df)
        keyed_table.replace(KeyScope(spark.range(1)), df)
    for output_table, n_rows in (
        (append_table, 5),
        (snapshot_table, 2),
        (keyed_table, 3),
    ):
        assert output_table.read().count() == n_rows
        assert_same_rows(read_output(spark, output_table.path), output_table.read())


def test_folder_write_and_read_round_trip(spark, tmp_path):
    folder = tmp_path / "süd inbox"
    files = [("a b-γ.mp4", b"RAWV"), ("100%.MKV", b"\0\1"), ("clip.gz", b"plain")]
    write_folder(
        spark.createDataFrame([(files[0][0], b"older")], "path string, content binary"),
        str(folder),
    )
    write_folder(
        spark.createDataFrame(files, "path string, content binary"), str(folder)
    )
    (folder / "held").mkdir()
    (folder / "held" / "c.mp4").write_bytes(b"c")

    def read_contents(*args) -> list[tuple]:
        return [
            (row.path, bytes(load_content(row.content)))
            for row in read_folder(spark, *args).collect()
        ]

    assert_same_rows(read_contents(folder.as_uri()), files)
    assert_same_rows(read_contents(f"{folder}/", True), [*files, ("held/c.mp4", b"c")])


def test_class_ids_are_zero_based_line_numbers(spark, tmp_path):
    Path(tmp_path, "classes.txt").write_bytes(b"person\r\n\n car \n")
    assert collect_rows(read_class_list(spark, f"{tmp_path}/classes.txt")) == [
        (0, "person\r"),
        (1, ""),
        (2, " car "),
    ]


RECORDS = [
    (2**40, "truck ", "", 99.9, timestamp_at(days=6, hours=2, minutes=30), 1),
    (2**40, None, None, None, timestamp_at(1), 2),
    (1, "🚚" * 50, "inbound", 0.1, timestamp_at(2), 3),
    (2, "car", "inbound", 91.0, timestamp_at(2), 3),
]


def test_database_append_deduplicates_records_from_retried_tasks(spark, database):
    append_records(table(spark, "tracking_data", RECORDS[:2] * 2), database)
    append_records(table(spark, "tracking_data", RECORDS), database)
    assert_same_rows(read_records(spark, database), RECORDS)


def test_database_append_raises_and_writes_nothing_on_key_conflict(spark, database):
    with pytest.raises(Exception, match="duplicate key"):
        append_records(
            table(
                spark,
                "tracking_data",
                [*RECORDS, (2, "truck", None, 1.0, timestamp_at(2), 3)],
            ),
            database,
        )
    assert collect_rows(read_records(spark, database)) == []


def test_database_append_raises_instead_of_truncating_long_strings(spark, database):
    with pytest.raises(Exception, match="truncation"):
        append_records(
            table(
                spark,
                "tracking_data",
                [*RECORDS, (9, "x" * 101, None, 1.0, timestamp_at(), 3)],
            ),
            database,
        )
    assert collect_rows(read_records(spark, database)) == []


def test_reports_support_single_site_table_and_push_filters_to_database(
    spark, database
):
    column_types = "id SMALLINT, vehicle_type VARCHAR(50), direction VARCHAR(50)"
    existing = table(spark, "tracking_data", RECORDS[3:]).drop("camera_id")
    existing.write.option("createTableColumnTypes", column_types).jdbc(
        database.url, database.table
    )
    append_records(
        table(spark, "tracking_data", [(3, "truck", None, 85.0, timestamp_at(), 1)]),
        database,
    )
    append_records(
        table(spark, "tracking_data", [(4, "truck ", None, 85.0, timestamp_at(), 1)]),
        database,
    )

    report = count_over_limit(read_records(spark, database))
    assert collect_rows(report) == [(2,)]
    assert "GreaterThan(speed,90.0)" in explain_plan(report)


def test_database_is_configured_from_environment_variables():
    # The host and credentials are dummy test values.
    environment = dict(
        POSTGRES_HOST="db.invalid",
        POSTGRES_DB="roads",
        POSTGRES_USER="u",
        POSTGRES_PASSWORD="not-real",
    )
    database = Database.from_environment(environment)
    assert database.url == "jdbc:postgresql://db.invalid:5432/roads"
    assert database.credentials == {
        "user": "u",
        "password": "not-real",
    } and "not-real" not in repr(database)
    assert (
        Database.from_environment(
            {**environment, "ROADTALLY_JDBC_URL": "jdbc:other"}
        ).url
        == "jdbc:other"
    )
    assert Database.from_environment({}) is None
