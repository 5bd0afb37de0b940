"""Test CSV reading and writing against Python's csv module. All data is synthetic; some is deliberately malformed."""

import csv
import os
import random

import pytest

from leadmill.core.scratch import session_settings
from leadmill.operators.browse import LeadFilter, LeadSort
from leadmill.operators.saved import repair_leads
from leadmill.plans.cleaning import parse_and_quarantine_files, score_files
from leadmill.plans.delivery import export_leads
from leadmill.queries.files import write_leads
from leadmill.schemas import EXPORT_HEADERS, SCORED_HEADERS, TEXT_COLUMNS
from leadmill.sources import lead_files, lead_folders
from leadmill.sources.csv_output import read_csv, write_csv
from leadmill.sources.inputs import read_table
from tests.awkward import BOM
from tests.brute_force import parse_csv
from tests.support import create_df, rows


def read_csv_output(folder):
    """Return the header shared by all CSV files in the folder, and their records in filename order."""
    headers, records = set(), []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *file_records = csv.reader(file, strict=True)
        headers.add(tuple(header))
        records += file_records
    (header,) = headers
    return list(header), records


def drop(folder, **files):
    folder.mkdir()
    for mtime_offset, (name, content) in enumerate(files.items()):
        (folder / f"{name}.csv").write_bytes(content.encode())
        os.utime(folder / f"{name}.csv", (1_700_000_000 + mtime_offset,) * 2)
    return str(folder)


def test_parser_matches_python_csv_on_random_text(spark):
    rng = random.Random(1)
    fragments = ["a", " ", ",", ",", '"', '"', "\n", "\r\n", "\\", "é"]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    contents = [rng.choice(["", BOM]) + "phone,city,email\n" + body for body in bodies]
    files_df = create_df(
        spark,
        "lead_files",
        (dict(file_id=n, kind="raw", content=c) for n, c in enumerate(contents)),
    )
    parsed_df = lead_files.parse_files(files_df)
    expected = [parse_csv(content) for content in contents]
    assert rows(parsed_df, "file_id", "status") == [
        (n, status) for n, (status, _, _) in enumerate(expected)
    ]
    assert rows(
        lead_files.extract_raw_records(parsed_df),
        "file_id",
        "row_no",
        "phone",
        "city",
        "email",
    ) == [
        (n, row_no, *(field or None for field in [*record, "", ""][:3]))
        for n, (_, _, records) in enumerate(expected)
        for row_no, record in enumerate(records, 1)
    ]


def test_reads_large_file_with_long_fields_without_truncation(spark):
    content = (
        "business_name,address\n"
        + 'A,"x"\r\n' * 100_000
        + 'Last,"'
        + 'say ""hi""\n' * 100_000
        + '"'
    )
    files_df = create_df(spark, "lead_files", [dict(kind="raw", content=content)])
    records_df = lead_files.extract_raw_records(lead_files.parse_files(files_df))
    assert rows(records_df.where("business_name = 'Last'"), "row_no", "address") == [
        (100_001, 'say "hi"\n' * 100_000)
    ]


def test_csv_round_trip_preserves_random_text(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "🏠",
        BOM,
        "007",
        "nan",
        "\0",
    ]
    texts = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2)]
        for _ in range(3000)
    ]
    schema = "first STRING, n INT, last STRING"
    df = create_df(
        spark,
        schema,
        (
            dict(first=first, n=n, last=last or None)
            for n, (first, last) in enumerate(texts)
        ),
    )
    for _ in range(2):
        write_csv(df.repartition(3), tmp_path)
    header, records = read_csv_output(tmp_path)
    assert header == ["first", "n", "last"]
    assert [
        [first, last]
        for first, _, last in sorted(records, key=lambda record: int(record[1]))
    ] == texts
    assert [
        [first, last]
        for _, first, last in rows(
            read_csv(spark, tmp_path, schema), "n", "first", "last"
        )
    ] == texts


@pytest.mark.parametrize("folder", ["sf0.01", "awkward_dir", "empty_dir"])
def test_csv_round_trip_preserves_raw_leads(request, spark, data_root, folder):
    data_dir = (
        request.getfixturevalue(folder)
        if folder.endswith("_dir")
        else str(data_root / folder)
    )
    assert rows(write_leads(spark, data_dir)) == rows(
        read_table(spark, data_dir, "raw_leads").fillna("")
    )


def test_export_preserves_order_across_files_and_overwrites_previous_output(
    spark, data_root, tmp_path
):
    leads_df = repair_leads(read_table(spark, str(data_root / "sf0.01"), "saved_leads"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = export_leads(
            leads_df,
            tmp_path,
            LeadFilter(min_score=40),
            LeadSort("business_name", "asc"),
        )
    header, records = read_csv_output(tmp_path)
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert header == list(EXPORT_HEADERS.values())
    assert records == [
        [str(value) for value in row]
        for _, *row in rows(exported_df, "sort_position", *EXPORT_HEADERS)
    ]

    export_leads(leads_df, tmp_path, LeadFilter(search="matches nothing"))
    assert read_csv_output(tmp_path) == (header, [])
    export_leads(
        leads_df, tmp_path, LeadFilter(search="matches nothing"), fallback_to_all=True
    )
    assert len(read_csv_output(tmp_path)[1]) == leads_df.count()


def test_score_files_writes_csv_and_preserves_unknown_columns(spark, store, tmp_path):
    source_dir = drop(
        tmp_path / "drop",
        zeta="phone,business_name,rating,a.b,Lead Score\n007,First,,x,1\n,Second,4.5,,2\n",
        alpha=f"{BOM}business_name,email,PHONE\r\nFirst,late@x.test\r\nThird,c@x.test,shouted\r\n",
        cut='business_name\n"Lost',
        header_only="business_name\n",
        empty="",
    )
    for _ in range(2):
        result = score_files(
            lead_folders.read_folder(spark, source_dir), store, tmp_path / "out"
        )
    assert result.summary == ("ok", 4, 3, 0, 1, 2)
    assert rows(store.table("quarantined_files").read(), "content") == [
        'business_name\n"Lost'
    ]

    header, records = read_csv_output(tmp_path / "out")
    assert header == [*TEXT_COLUMNS, "PHONE", "a.b", "rating", *SCORED_HEADERS.values()]
    assert [
        (record[0], record[1], *record[13:16], record[-2]) for record in records
    ] == [
        ("Third", "", "shouted", "", "0", "40"),
        ("First", "007", "", "x", "0", "20"),
        ("Second", "", "", "", "4.5", "0"),
    ]


def test_each_unknown_column_maps_to_separate_output_column(spark, store, tmp_path):
    names = ["Email", "Notes", "notes", *(f"extra {number}" for number in range(600))]
    source_dir = drop(
        tmp_path / "drop",
        wide=f"business_name,{','.join(names)}\nA,{','.join(names)}\n",
    )
    score_files(lead_folders.read_folder(spark, source_dir), store, tmp_path / "out")
    header, (record,) = read_csv_output(tmp_path / "out")
    assert header[13:-6] == record[13:-6] == sorted(names)


def test_chunked_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    fields = [
        "",
        "7",
        "é",
        'a"b',
        '"x\ny"',
        '"\n\n\n""\n\n,\r\n"z',
        f"{BOM}q",
        '"1,\n2"',
        "c\rd",
    ]

    def generate_csv(suffix):
        lines = [
            ",".join(rng.choices(fields, k=rng.randrange(4)))
            for _ in range(rng.randrange(40))
        ]
        prefix = rng.choice(["", BOM, "\n" * 7])
        line_sep = rng.choice(["\n", "\r\n"])
        return prefix + line_sep.join(["phone,n,city", *lines]) + suffix

    suffixes = ["", "\n", "\r", '\n"cut\n\n\n', "\n1,2,3,4"] * 8
    source_dir = drop(
        tmp_path / "drop",
        **{f"file {n}": generate_csv(suffix) for n, suffix in enumerate(suffixes)},
    )

    def read_and_parse():
        files_df = lead_folders.read_folder(spark, source_dir)
        parsed_df = lead_files.parse_files(files_df)
        results = (
            lead_files.summarize_files(parsed_df),
            lead_files.extract_raw_records(parsed_df),
            lead_files.extract_extra_cells(parsed_df),
        )
        return files_df, [rows(result.drop("extras")) for result in results]

    whole_files_df, expected = read_and_parse()
    monkeypatch.setattr(lead_folders, "WHOLE_FILE_BYTES", 60)
    monkeypatch.setattr(lead_folders, "LINES_PER_PART", 3)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        chunked_df, actual = read_and_parse()
    assert actual == expected
    chunks = rows(chunked_df, "file_id", "part", "content")
    assert len(chunks) > 200
    for file_id, text in rows(whole_files_df, "file_id", "content"):
        assert (
            "".join(
                chunk for chunk_file_id, _, chunk in chunks if chunk_file_id == file_id
            )
            == text
        )


def test_large_file_with_unclosed_quote_is_quarantined_in_small_chunks(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(lead_folders, "WHOLE_FILE_BYTES", 60)
    monkeypatch.setattr(lead_folders, "LINES_PER_PART", 10)
    content = 'business_name,city\n"Cut,Alton\n' + "Gym,Alton\n" * 500
    parsed_df = parse_and_quarantine_files(
        lead_folders.read_folder(spark, drop(tmp_path / "drop", cut=content)), store
    )
    assert rows(lead_files.summarize_files(parsed_df), "status", "records") == [
        ("malformed", 0)
    ]
    chunks = [
        text
        for _, text in rows(store.table("quarantined_files").read(), "part", "content")
    ]
    assert "".join(chunks) == content and max(map(len, chunks)) < 120


def test_does_not_overwrite_folder_containing_other_files(spark, store, tmp_path):
    source_dir = drop(tmp_path / "drop", one="business_name\nA\n")
    with pytest.raises(FileExistsError):
        score_files(lead_folders.read_folder(spark, source_dir), store, source_dir)
    assert os.listdir(source_dir) == ["one.csv"]


def test_missing_folder_returns_no_leads_status(spark, store, tmp_path):
    result = score_files(
        lead_folders.read_folder(spark, tmp_path / "nowhere"), store, tmp_path / "out"
    )
    assert result.summary.status == "no_leads"
    assert not (tmp_path / "out").exists()


def test_scored_files_can_be_read_back(spark, store, tmp_path):
    source_dir = drop(
        tmp_path / "drop", one='business_name,email\n"A, ""B""\nC",a@x.test\n'
    )
    score_files(lead_folders.read_folder(spark, source_dir), store, tmp_path / "out")
    files_df = lead_folders.read_folder(spark, tmp_path / "out", "scored")
    scored_df = lead_files.extract_scored_records(lead_files.parse_files(files_df))
    assert rows(scored_df, "id", "business_name", "has_email", "lead_score") == [
        (0, 'A, "B"\nC', "Yes", 40.0)
    ]
