"""A large multiline CSV file is read in parallel and yields the same rows as a single-task read."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from spendlink.schemas import RAW_ACCOUNTS
from spendlink.sources.csv import read_csv
from tests.helpers import assert_df_equal, collect_sorted, session_settings

HEADER = ["id", "notes", "company_name"]


@pytest.fixture
def small_splits(spark):
    return lambda: session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2000"}
    )


def generate_records(count: int) -> list[tuple]:
    """Generate records whose notes contain quotes, commas, newlines and lines resembling records or the header."""
    rng = random.Random(30)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        '",',
        '\n7,"x",y\n',
        ",".join(HEADER),
        " é ",
        "text",
    ]
    records = [
        (n, "".join(rng.choices(fragments, k=n % 9)), rng.choice(["Velmo", "a\nb", ""]))
        for n in range(count)
    ]
    return [*records, (count, "a line without a quote\n" * 400, "spans several splits")]


def to_csv_text(records: list[tuple], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([HEADER, *records])
    return buffer.getvalue()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_single_multiline_file_is_read_in_parallel(
    spark, tmp_path, small_splits, quoting
):
    records = generate_records(600)
    file = tmp_path / "crm.csv"
    file.write_text(
        to_csv_text(records, quoting=quoting, lineterminator="\n").removesuffix("\n"),
        encoding="utf-8-sig",
    )
    with small_splits():
        accounts = read_csv(spark, str(file), RAW_ACCOUNTS)
    assert collect_sorted(accounts) == [
        (n, notes or None, name or None) for n, notes, name in records
    ]
    assert (
        max(
            size
            for _, size in collect_sorted(
                accounts.groupBy(spark_partition_id()).count()
            )
        )
        < len(records) / 5
    )


def test_split_read_matches_unsplit_read_with_mixed_sizes_line_endings_and_unescaped_quotes(
    spark, tmp_path, small_splits
):
    # The unescaped quotes and blank lines are intentional.
    irregular_text = '1,5" pipe,"a\nb"\n\n2,pipe 5",x\n' * 150
    unix_text = to_csv_text(generate_records(80), lineterminator="\n")
    files = {
        "unix": "\n" + unix_text + irregular_text,
        "windows": (unix_text + irregular_text).replace("\n", "\r\n"),
    }
    files["small"] = to_csv_text([(1, "two\r\nlines", "Velmo")])
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    expected = read_csv(spark, str(tmp_path), RAW_ACCOUNTS).toArrow()
    assert len(expected) == 2 * (81 + 300) + 1
    with small_splits():
        assert_df_equal(read_csv(spark, str(tmp_path), RAW_ACCOUNTS), expected)


@pytest.mark.parametrize(
    ("first", "last", "complaint"),
    [
        (",".join(HEADER), '7,"never closed\n', "ends inside a quoted field"),
        (",".join(HEADER), "7,too,many,fields\n", "MALFORMED"),
        ("notes,id,company_name", "", "(?i)header"),
    ],
)
def test_large_malformed_file_fails_job(
    spark, tmp_path, small_splits, first, last, complaint
):
    # The second file is intentionally malformed.
    body = "1,2,3\n" * 900
    (tmp_path / "a.csv").write_text(f"{','.join(HEADER)}\n{body}")
    (tmp_path / "b.csv").write_text(f"{first}\n{body}{last}")
    with small_splits(), pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), RAW_ACCOUNTS).select("id").collect()
