from itertools import product

import pandas as pd
import pytest

from foldwright.operators.schema import SchemaError, TableSpec
from foldwright.runtime import create_small_df
from foldwright.sources import csv_files, tables
from foldwright.sources.prediction_files import load_prediction_files
from foldwright.sources.runs import Run
from tests.helpers import to_sorted_pandas, collect_sorted_rows, stored, write_files


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    alphabet = [
        "a",
        " ",
        "\t",
        "\n",
        "\r",
        ",",
        '"',
        "\\",
        "#",
        "\0",
        "\ufeff",
        "\N{CHAIR}",
    ]
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [
        (text, i, text)
        for i, text in enumerate([*values, "NA", "first", "x" * 2_000_000])
    ]
    df = create_small_df(spark, rows, "first string, id bigint, last string")
    csv_files.publish_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        csv_files.read_published_csv(spark, str(tmp_path))
    ) == collect_sorted_rows(df)


def test_publish_csv_replaces_previous_output(spark, tmp_path):
    csv_files.publish_csv(spark.range(50), str(tmp_path))
    csv_files.publish_csv(spark.range(2), str(tmp_path))
    assert collect_sorted_rows(csv_files.read_published_csv(spark, str(tmp_path))) == [
        (0,),
        (1,),
    ]


def test_external_csv_schema_is_inferred_from_all_values(spark, tmp_path):
    header = "n,x,word,gap\r\n"
    files = {
        "a.csv": header + '1,2,3,NA\r\nN/A,"2.5",4,\r\n',
        "b.csv": header + '3,nan,"a,""b",null',
    }
    df = tables.read_table(spark, write_files(tmp_path, files)).drop("id")
    assert dict(df.dtypes) == {
        "n": "bigint",
        "x": "double",
        "word": "string",
        "gap": "double",
    }
    assert collect_sorted_rows(df) == [
        (1, 2, "3", None),
        (3, None, 'a,"b', None),
        (None, 2.5, "4", None),
    ]


def test_read_table_supports_type_overrides_and_multiline_fields(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": 'note,y\n"two\nlines",007\n'})
    df = tables.read_table(spark, input_dir, TableSpec(multi_line=True), as_text=["y"])
    assert collect_sorted_rows(df) == [(0, "two\nlines", "007")]


@pytest.mark.parametrize("multi_line", [False, True])
def test_records_with_extra_fields_are_quarantined_and_counted(
    spark, tmp_path, multi_line
):
    # Synthetic records, two of which are intentionally malformed.
    csv_text = (
        'w,name,y\n1,30" desk,5\n2,5,a,99\n\n3,the "big" one\n4,b,6,\n5,"c,d",7\n'
    )
    input_dir = write_files(tmp_path / "in", {"a.csv": csv_text})
    run = Run.start(spark, str(tmp_path))
    df = tables.read_table(spark, input_dir, TableSpec(multi_line=multi_line), run=run)
    valid_rows = [
        (0, 1, '30" desk', 5),
        (1, 3, 'the "big" one', None),
        (2, 5, "c,d", 7),
    ]
    assert collect_sorted_rows(df) == valid_rows
    (malformed,) = run.finish().report["malformed_records"]
    quarantined_df = spark.read.parquet(malformed["path"]).select("record")
    assert (malformed["count"], collect_sorted_rows(quarantined_df)) == (
        2,
        [("2,5,a,99",), ("4,b,6,",)],
    )


def test_unbalanced_quotes_do_not_drop_lines_or_prevent_file_splitting(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    csv_text = "x,name,y\n" + '1,30" desk,2\n' * 400 + '3,"two\nlines",4\n5,last,6\n'
    scan = csv_files.scan_csv(spark, write_files(tmp_path, {"a.csv": csv_text}))
    assert scan.rows.select("_block").distinct().count() > 10
    assert collect_sorted_rows(scan.rows.groupBy("x", "name").count()) == [
        (1, '30" desk', 400),
        (5, "last", 1),
    ]
    assert collect_sorted_rows(scan.rejects.select("record")) == [
        ('3,"two',),
        ('lines",4',),
    ]


def test_read_table_rejects_mismatched_headers(spark, tmp_path):
    with pytest.raises(SchemaError, match="headers"):
        tables.read_table(
            spark, write_files(tmp_path, {"a.csv": "x,y\n1,2", "b.csv": "y,x\n2,1"})
        )


def test_read_table_preserves_all_rows_of_pandas_export(spark, data_dir, tmp_path):
    listings = stored(data_dir, "price_train")
    listings.to_csv(tmp_path / "train.csv")
    spec = TableSpec(multi_line=True)
    actual = to_sorted_pandas(
        tables.read_table(spark, f"{tmp_path}/train.csv", spec), "id"
    )
    expected = pd.read_csv(tmp_path / "train.csv", index_col="id")
    pd.testing.assert_frame_equal(
        actual.fillna(-1), expected.fillna(-1), check_dtype=False
    )


def test_string_columns_in_train_are_read_as_strings_in_test(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": "id,code,y\n1,A7,0\n", "b.csv": "id,code\n2,007\n"}
    )
    paths = f"{input_dir}/a.csv", f"{input_dir}/b.csv"
    _, test_df = tables.read_train_and_test(spark, *paths, TableSpec("y"))
    assert collect_sorted_rows(test_df) == [(2, "007")]


def test_tables_without_ids_get_sequential_ids_in_file_order(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    values_by_file = {"b.csv": range(400, 900), "a.csv": range(400)}
    files = {
        name: "x,y\n" + "".join(f"{i},1\n" for i in values)
        for name, values in values_by_file.items()
    }
    input_dir = write_files(tmp_path, files)
    train_df, test_df = tables.read_train_and_test(
        spark, input_dir, f"{input_dir}/a.csv", TableSpec("y")
    )
    assert sorted(train_df.collect()) == [(i, i, 1) for i in range(900)]
    assert test_df.columns == ["id", "x"]
    with pytest.raises(SchemaError, match="price"):
        tables.read_train_and_test(spark, input_dir, input_dir, TableSpec("price"))
