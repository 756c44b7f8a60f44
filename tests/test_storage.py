"""Test CSV delivery files, exports, output publishing and incremental tables."""

import csv
import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from patronage.queries import inputs
from patronage.sources import deliveries, folders
from patronage.sources.exports import export_csv
from patronage.sources.incremental import IncrementalTable, merge_by_latest_batch
from patronage.sources.tables import SCHEMAS, create_literal_table
from tests.awkward_tables import HEADER
from tests.comparison import assert_rows_equal
from tests.rows import get_column_values

CSV_RECORD = "1,7,2,3,4.5,1,1,1,111,Valdrenia,Promising"


def inject_executor_failure(df):
    return df.filter(F.raise_error("executor trouble").isNull())


@pytest.mark.parametrize(
    ("lines_per_file", "files_of_the_largest"), [(10_000, 1), (500, 3)]
)
def test_restored_files_match_archived_records(
    spark, awkward_dir, tmp_path, lines_per_file, files_of_the_largest
):
    lines_df = inputs.load_archived_lines(spark, awkward_dir)
    restored_dir = deliveries.restore_files(
        lines_df.repartition(4), str(tmp_path / "files"), lines_per_file
    )
    assert (
        len(list(Path(restored_dir).glob("file_id=1/*/part-*"))) == files_of_the_largest
    )
    assert_rows_equal(
        deliveries.read_deliveries(spark, restored_dir).collect(),
        deliveries.parse_archived_records(lines_df).collect(),
    )


def test_file_ids_are_unique_and_taken_from_numeric_file_names(spark, tmp_path):
    (tmp_path / "17.csv").write_text(f"{HEADER}\r\n{CSV_RECORD}\r\n")
    (tmp_path / "18.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{CSV_RECORD}\n".encode())
    )
    for branch in "north", "south":
        (tmp_path / f"{branch}-17.csv").write_text(f"{HEADER}\n{CSV_RECORD}\n")
    records_df = deliveries.read_deliveries(spark, str(tmp_path))
    file_ids = set(get_column_values(records_df, "file_id"))
    assert len(file_ids) == 4 and {17, 18} < file_ids
    assert get_column_values(records_df, "customer_segment") == ["Promising"] * 4


def test_reordered_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "reordered.csv").write_text(
        ",Monetary,Shop,CustomerID\n1,4.5,north,7\n"
    )
    inferred_df = deliveries.read_by_header(spark, str(tmp_path))
    assert inferred_df.select("customer_id", "monetary", "Shop").first() == (
        7,
        4.5,
        "north",
    )
    assert (
        deliveries.read_by_header(spark, str(tmp_path), infer=False).first().monetary
        == "4.5"
    )


def test_deliveries_with_reordered_columns_produce_same_records(spark, tmp_path):
    def reverse_columns(line):
        index, *fields = line.split(",")
        return ",".join([index, *reversed(fields)])

    (tmp_path / "1.csv").write_text(f"{HEADER}\n{CSV_RECORD}\n")
    expected = deliveries.read_deliveries(spark, str(tmp_path)).collect()
    (tmp_path / "1.csv").write_text(
        f"{reverse_columns(HEADER)}\n{reverse_columns(CSV_RECORD)}\n"
    )
    assert (
        deliveries.read_deliveries(spark, str(tmp_path), by_header=True).collect()
        == expected
    )


def test_valid_quoting_round_trips_and_malformed_quoting_is_tolerated(spark, tmp_path):
    # Fuzz with random strings of characters that commonly break CSV parsers.
    rng = random.Random(0)

    def generate_text(length_bound):
        return "".join(
            rng.choices('""",,\\ #\'a\t\0é😀', k=rng.randrange(length_bound))
        )

    def format_csv_field(field):
        needs_quotes = '"' in field or "," in field or rng.random() < 0.3
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    records = [
        [generate_text(5) for _ in range(rng.randrange(2, 14))] for _ in range(3000)
    ]
    rows = [
        (1, line_no, ",".join(map(format_csv_field, record)))
        for line_no, record in enumerate(records, 2)
    ]
    rows += [(2, line_no, f"x{generate_text(40)}") for line_no in range(2, 1002)]
    expected = [
        [field or None for field in [*record, *[""] * 11][:11]] for record in records
    ]

    lines_df = create_literal_table(spark, rows, SCHEMAS["rfm_csv_lines"])
    restored_dir = deliveries.restore_files(lines_df, str(tmp_path / "files"))
    for records_df in deliveries.parse_archived_records(
        lines_df
    ), deliveries.read_deliveries(spark, restored_dir):
        well_formed_df = records_df.filter("file_id = 1").drop("file_id")
        assert_rows_equal(well_formed_df.collect(), expected)
        assert_rows_equal(
            well_formed_df.select("customer_segment").collect(),
            [record[-1:] for record in expected],
        )
        assert len(records_df.filter("file_id = 2").collect()) == 1000
    assert_rows_equal(
        export_csv(well_formed_df, str(tmp_path / "export")).collect(), expected
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    expected = [
        (file_id, line_no, f"line {line_no}" * (line_no % 3))
        for file_id in (1, 2)
        for line_no in range(1, 150 * file_id)
    ]
    for file_id in 1, 2:
        (tmp_path / f"{file_id}.csv").write_text(
            "".join(f"{row[2]}\n" for row in expected if row[0] == file_id)
        )
    assert_rows_equal(deliveries.read_lines(session, str(tmp_path)).collect(), expected)


def test_export_writes_standard_csv_and_round_trips(spark, tmp_path):
    texts = [
        'say "hi"',
        '"',
        "a,b",
        " padded ",
        "back\\slash\\",
        '\\"',
        "#hash",
        "青岚国",
        "NULL",
        " ",
        None,
    ]
    rows = [(text, 0.1 + i) for i, text in enumerate(texts)]
    round_trip_df = export_csv(
        create_literal_table(spark, rows, "text string, amount double"),
        str(tmp_path / "export"),
    )
    assert_rows_equal(round_trip_df.collect(), rows)
    records = [
        row
        for part_file in tmp_path.glob("export/*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert_rows_equal(
        [(row["text"] or None, float(row["amount"])) for row in records], rows
    )


def test_publish_overwrites_only_on_success_and_archives_previous_output(
    spark, tmp_path
):
    target_path = str(tmp_path / "table")
    folders.publish_parquet(spark.range(3), target_path)
    with pytest.raises(Exception, match="executor trouble"):
        folders.publish_parquet(inject_executor_failure(spark.range(9)), target_path)
    assert spark.read.parquet(target_path).count() == 3
    assert list((tmp_path / "_drafts").glob("*/*.parquet")) == []

    assert folders.publish_parquet(spark.range(5), f"{target_path}/").count() == 5
    (superseded_dir,) = (tmp_path / "_superseded").iterdir()
    assert spark.read.parquet(str(superseded_dir)).count() == 3


def test_failed_commit_rolls_back_to_previous_output(spark, tmp_path):
    target_path = str(tmp_path / "table")
    folders.publish_parquet(spark.range(3), target_path)
    with pytest.raises(Exception, match="never written"):
        folders.put_in_place(spark, str(tmp_path / "never written"), target_path)
    assert spark.read.parquet(target_path).count() == 3


def test_publish_restores_backup_left_by_interrupted_run(spark, tmp_path):
    target_path = str(tmp_path / "table")
    spark.range(3).write.parquet(str(tmp_path / "_replacing" / "table"))
    with pytest.raises(Exception, match="executor trouble"):
        folders.publish_parquet(inject_executor_failure(spark.range(9)), target_path)
    assert spark.read.parquet(target_path).count() == 3


def test_scratch_folder_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with folders.scratch_folder(spark, "work") as scratch_dir:
        folders.write_table(spark.range(1), scratch_dir)
        assert scratch_dir.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and folders.exists(spark, scratch_dir)
    assert not folders.exists(spark, scratch_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(session)


class TestIncrementalTable:
    SCHEMA = "id int, note string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return IncrementalTable(
            spark, str(tmp_path), self.SCHEMA, merge_by_latest_batch("id")
        )

    def rows(self, spark, *rows):
        return create_literal_table(spark, rows, self.SCHEMA)

    def test_add_upserts_by_key_and_is_idempotent(self, spark, table):
        assert table.read().collect() == []
        table.add(self.rows(spark, (1, "a"), (1, "b"), (2, "c")), "first")
        table.add(self.rows(spark, (1, "d")), "second")
        assert table.add(self.rows(spark, (9, "again")), "second").collect() == [
            (1, "d")
        ]
        assert_rows_equal(table.read().collect(), [(1, "d"), (2, "c")])
        previous_version_df = table.read(
            keys=create_literal_table(spark, [(1,)], "id int"), before="second"
        )
        assert_rows_equal(previous_version_df.collect(), [(1, "a"), (1, "b")])

    def test_failed_batch_is_not_committed(self, spark, table):
        table.add(self.rows(spark, (1, "a")), "first")
        with pytest.raises(Exception, match="executor trouble"):
            table.add(
                inject_executor_failure(self.rows(spark, (1, "b")).repartition(2)),
                "second",
            )
        assert table.labels() == {"first"} and table.read().collect() == [(1, "a")]

    def test_compaction_limits_directories_read_and_preserves_data(
        self, spark, table, eager_compaction
    ):
        for i in range(6):
            table.add(self.rows(spark, (i % 4, str(i))), str(i))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
        assert_rows_equal(
            table.read().collect(), [(0, "4"), (1, "5"), (2, "2"), (3, "3")]
        )
        assert_rows_equal(
            table.read(before="5").collect(), [(0, "4"), (1, "1"), (2, "2"), (3, "3")]
        )
