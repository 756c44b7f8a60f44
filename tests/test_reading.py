"""Test CSV ingestion: no dropped or spurious rows, no failures on malformed lines, and per-file header mapping."""

import csv
import io
import random

import pytest

from patronage.plans import batch_report, dashboard
from patronage.sources import deliveries
from patronage.sources.exports import export_csv
from patronage.sources.headers import bind_headers
from patronage.sources.lines import scan_lines
from patronage.sources.tables import SCHEMAS, create_literal_table
from patronage.streaming.deliveries import DeliveryIngest, HeaderImport
from tests.awkward_tables import HEADER
from tests.comparison import assert_rows_equal
from tests.rows import get_column_values
from tests.scans import rows_scanned

SHORT_HEADER = "Customer_Segment,Country,Monetary,Recency,Frequency,CustomerID"


def record(customer_id, country="Valdrenia"):
    return f"0,{customer_id},2,3,4.5,1,1,1,111,{country},Promising"


def test_batch_stream_and_archive_readers_parse_edge_case_lines_consistently(
    spark, tmp_path
):
    # Synthetic edge-case lines.
    lines_by_file = {
        1: [HEADER, record(1), "\t", "", "  ", HEADER, "\0"],
        2: [
            HEADER,
            record(2) + "," * 200_001,
            record(3, '"Val\rdrenia"'),
            record(4) + "\r",
        ],
        3: ["\t", record(5)],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    lines_df = create_literal_table(spark, rows, SCHEMAS["rfm_csv_lines"])
    input_dir = deliveries.restore_files(lines_df, str(tmp_path / "files"))
    expected = [
        *((str(customer_id), "Valdrenia", "Promising") for customer_id in (1, 2, 5)),
        *[(None, None, None)] * 2,
        ("CustomerID", "Country", "Customer_Segment"),
        ("3", "Val\rdrenia", "Promising"),
        ("4", "Valdrenia", "Promising\r"),
    ]
    for records_df in deliveries.parse_archived_records(
        lines_df
    ), deliveries.read_deliveries(spark, input_dir):
        assert_rows_equal(
            records_df.select("customer_id", "country", "customer_segment").collect(),
            expected,
        )

    job = DeliveryIngest(spark, str(tmp_path / "job"))
    output_dfs = (
        job.catch_up(deliveries.watch_deliveries(spark, input_dir)),
        job.quarantine.read(),
    )
    streamed_rows = [
        row
        for df in output_dfs
        for row in df.select("country", "customer_segment").collect()
    ]
    assert_rows_equal(streamed_rows, [row[1:] for row in expected])


def test_jobs_scan_input_once_and_preview_raw_values_in_line_order(spark, tmp_path):
    path = tmp_path / "1.csv"
    path.write_text(
        "\r\n".join(["", "9,guest, 2,3.70,90,1,,1,111,X,NULL", record(20), record(10)])
    )
    with rows_scanned(spark, "Format: Text") as scanned_row_counts:
        batch_report.run_batch_report(spark, str(path), str(tmp_path))
        customers_df = dashboard.load_dashboard(
            spark, str(path), str(tmp_path / "customers")
        )
    assert scanned_row_counts["Format: Text"] == 2 * 4
    preview_df = spark.read.parquet(str(tmp_path / "batch_report" / "raw_preview"))
    assert preview_df.first() == (
        "guest",
        " 2",
        "3.70",
        "90",
        "1",
        None,
        "1",
        "111",
        "X",
        "NULL",
    )
    assert get_column_values(preview_df, "customer_id") == ["guest", "20", "10"]
    assert get_column_values(customers_df.orderBy("row_index"), "customer_id") == [
        20,
        10,
    ]


def test_files_with_different_headers_are_mapped_by_name_or_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text(f"{HEADER}\n{record(1)}\n")
    (tmp_path / "2.csv").write_text(
        f"{HEADER.replace('Frequency,Recency', 'Recency,Frequency')}\n{record(2)}\n"
    )
    records_df = deliveries.read_deliveries(spark, str(tmp_path), by_header=True)
    assert_rows_equal(
        records_df.select("file_id", "frequency", "recency").collect(),
        [(1, "2", "3"), (2, "3", "2")],
    )
    with pytest.raises(Exception, match="header does not conform"):
        deliveries.read_by_header(spark, str(tmp_path), infer=False).collect()
    (tmp_path / "3.csv").write_text(HEADER.replace("Monetary", "Spend"))
    with pytest.raises(ValueError, match="3.csv lacks.*Monetary"):
        deliveries.read_deliveries(spark, str(tmp_path), by_header=True)


def test_quoted_line_breaks_are_preserved_across_task_boundaries(spark, tmp_path):
    # Fuzz with random strings of characters that commonly break CSV parsers.
    rng, buffer = random.Random(0), io.StringIO()
    records = [
        ["".join(rng.choices('"",\n\n\ra ', k=rng.randrange(9))) for _ in range(6)]
        for _ in range(400)
    ]
    csv.writer(buffer).writerows(records)
    (tmp_path / "1.csv").write_bytes(
        f'{SHORT_HEADER}\n5" disk,b,c,d,e,f\n{buffer.getvalue()}'.encode()
    )
    parsed_files = bind_headers(
        scan_lines(spark.read, str(tmp_path / "1.csv")),
        str(tmp_path / "work"),
        lines_per_task=3,
    )
    records_df = parsed_files.records.select(
        "customer_segment", "country", "monetary", "recency", "frequency", "customer_id"
    )
    assert_rows_equal(
        records_df.collect(),
        [['5" disk', *"bcdef"], *([field or None for field in row] for row in records)],
    )


@pytest.mark.parametrize("lines_per_task", [1, 2, 1000])
def test_bind_headers_parses_edge_case_files_identically_for_any_chunk_size(
    spark, tmp_path, lines_per_task
):
    # Synthetic malformed and edge-case files.
    contents = {
        1: f'"A\n\nnote",{SHORT_HEADER}\n,a,b,,,,1\n\n  \n,a,b,,,,1\n,,"x\n\n\ny",,,,\n',
        2: f'{SHORT_HEADER}\nc,d,,,,2\ne,"never closed\nf\ng\nh',
        3: SHORT_HEADER,
        4: "",
        5: f"\n{SHORT_HEADER}\na,b,,,,5\n",
    }
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for file_id, content in contents.items():
        (input_dir / f"{file_id}.csv").write_text(content)
    parsed_files = bind_headers(
        scan_lines(spark.read, str(input_dir)), str(tmp_path / "work"), lines_per_task
    )
    assert_rows_equal(
        parsed_files.records.select(
            "file_id", "line_no", "customer_segment", "country", "customer_id"
        ).collect(),
        [
            (1, 4, "a", "b", "1"),
            (1, 7, "a", "b", "1"),
            (1, 8, None, "x\n\n\ny", None),
            (2, 2, "c", "d", "2"),
            (2, 3, "e", '"never closed\nf\ng\nh', None),
        ],
    )
    assert [
        path.rpartition("/")[2]
        for path in get_column_values(parsed_files.refused, "file_path")
    ] == ["5.csv"]


def test_bind_headers_scans_staged_lines_at_most_four_times(spark, tmp_path):
    num_records, path = 1000, tmp_path / "1.csv"
    path.write_text("\n".join([HEADER, *map(record, range(num_records))]))
    with rows_scanned(spark, "Format: Parquet") as scanned_row_counts:
        parsed_files = bind_headers(
            scan_lines(spark.read, str(path)), str(tmp_path / "work")
        )
        assert len(parsed_files.records.collect()) == num_records
    assert num_records <= scanned_row_counts.total() < 4.1 * num_records


def test_header_import_records_rejected_files_and_ingests_new_files_once(
    spark, tmp_path
):
    input_dir = tmp_path / "files"
    job = HeaderImport(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    (input_dir / "usual.csv").write_text(f"{HEADER}\n{record(1)}\n")
    (input_dir / "unusable.csv").write_text(
        f"{HEADER.replace('Monetary', 'rankM')}\n{record(2)}\n"
    )
    job.catch_up(deliveries.watch_deliveries(spark, str(input_dir)))
    (input_dir / "later.csv").write_text(
        f'Note,Note,{SHORT_HEADER}\nx,y,At Risk,"Kestria,\n Republic of",9.5,8,7.9,3\n'
    )
    assert sorted(
        job.catch_up(deliveries.watch_deliveries(spark, str(input_dir))).collect()
    ) == [
        (1, 2, 3, 4.5, 1, 1, 1, 111, "Valdrenia", "Promising"),
        (3, 7, 8, 9.5, None, None, None, None, "Kestria,\n Republic of", "At Risk"),
    ]
    assert job.refused.read().drop("file_path").collect() == [(["Monetary"], ["rankM"])]


def test_csv_export_round_trips_line_breaks(spark, tmp_path):
    rows = [
        (text, text)
        for text in ("a\nb", "a\r\nb", "a\rb", "\n", "end\r", '"\n",', "\t")
    ]
    round_trip_df = export_csv(
        create_literal_table(spark, rows, "first string, last string"),
        str(tmp_path / "export"),
    )
    assert_rows_equal(round_trip_df.collect(), rows)
    part_files = (
        io.StringIO(part_file.read_bytes().decode(), newline="")
        for part_file in tmp_path.glob("export/*.csv")
    )
    assert_rows_equal(
        [row.values() for part_file in part_files for row in csv.DictReader(part_file)],
        rows,
    )
