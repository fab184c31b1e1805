"""Tests for reading CSV directories, writing outputs and persisting state."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    read_csv_folder,
    run_sql,
    collect_tuples,
)
from tests.support.stops import Stopped, crash_at_step
from tests.support.tables import (
    csv_line,
    make_edge_case_tables,
    read_table,
    write_tables,
)
from txscore.errors import InputError, MissingColumnsError
from txscore.plans import ingest, ingest_sql, perceptrons, trees, trials
from txscore.runtime import create_local_df
from txscore.schema import (
    LABELLED_PAYMENT_SCHEMA,
    MASTER_KEYS,
    TABLE_SCHEMAS,
    TEST,
    TRAIN,
    csv_name,
)
from txscore.sources import stored_table
from txscore.sources.csv_tables import read_inferred
from txscore.sources.data_folder import DataFolder
from txscore.sources.journal import Journal
from txscore.sources.lines import read_lines
from txscore.sources.outputs import Outputs
from txscore.sources.stored_table import VersionedTable


def write_lines(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{line or ''}\n" for line in lines).encode())


def write_csv(path, columns, rows):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    records = (
        csv_line(nullify_non_finite(row[column]) for column in columns) for row in rows
    )
    write_lines(path, [csv_line(map(csv_name, columns)), *records])


def write_as_csv(data_dir, out_dir, transform=dict):
    """Export the tables in `data_dir` as equivalent source CSV files in `out_dir`."""
    rows_by_file = defaultdict(list)
    for row in sorted(read_table(data_dir, TRAIN), key=lambda row: row["row_no"]):
        rows_by_file[row["source_file"]].append(row)
    for name, rows in rows_by_file.items():
        write_csv(out_dir / name, LABELLED_PAYMENT_SCHEMA, map(transform, rows))
    for name in (TEST, *MASTER_KEYS):
        write_csv(
            out_dir / f"{name}.csv",
            TABLE_SCHEMAS[name],
            map(transform, read_table(data_dir, name)),
        )
    return str(out_dir)


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory):
    return write_as_csv(small_dir, tmp_path_factory.mktemp("csv"))


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "2000")
    files = {
        "in a+b [1]%.txt": [f"line {n}\r" for n in range(900)],
        "in_2": ["", "x"],
        "in_3": [],
    }
    for name, lines in {**files, "other": ["y"]}.items():
        write_lines(tmp_path / name, lines)
    assert_same_rows(
        read_lines(spark, tmp_path, prefix="in"),
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate([None, *lines])
        ],
    )


def test_directory_ingest_matches_csv_lines_table(spark, odd_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    files = defaultdict(list)
    for line in sorted(
        make_edge_case_tables()["csv_lines"], key=lambda line: line["line_no"]
    ):
        files[line["file_name"]].append(line["line_text"])
    for name, lines in files.items():
        write_lines(inbox / name, lines)

    results = {
        ingest_sql.ACCEPTED_RECORDS: ingest.csv_scan(spark, inbox, output_dir),
        ingest_sql.REJECTED_LINES: spark.read.parquet(
            str(output_dir / "quarantine.parquet")
        ),
        ingest_sql.TRAINING_FILE_BATCHES: ingest.prefix_scan(spark, inbox),
    }
    for sql, result_df in results.items():
        assert_same_table(result_df.toArrow(), run_sql(odd_dir, sql))


def test_csv_ingest_parses_valid_records_and_rejects_malformed_lines(spark, tmp_path):
    # Synthetic records; the last four are intentionally malformed.
    lines = ["TX_AMOUNT,TX_ID", '" 2.5e1 ","a,""b"""', 'NA,x"y', "3"]
    lines += ['1,"z', "1,z,", "1;5,z", '1,"z"z']
    write_lines(tmp_path / "transactions_a.csv", lines)
    assert_same_rows(
        ingest.csv_scan(spark, tmp_path).select("line_no", "tx_amount", "tx_id"),
        [(2, 25.0, 'a,"b"'), (3, None, 'x"y'), (4, 3.0, None)],
    )
    assert_same_rows(
        ingest.csv_rejects(spark, tmp_path).select("line_no", "reason", "column_name"),
        [
            (5, "bad_quote", None),
            (6, "too_many_fields", None),
            (7, "bad_value", "tx_amount"),
            (8, "bad_quote", None),
        ],
    )


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["k,x,it's.ok,code", "1,NA,true,7", "2,3.5,,8"])
    write_lines(tmp_path / "b.csv", ["k,x,it's.ok,code", "3,4,,n/k"])
    df = read_inferred(spark, tmp_path).accepted.drop("file_name", "line_no")
    expected_types = {
        "k": "bigint",
        "x": "double",
        "it's.ok": "boolean",
        "code": "string",
    }
    assert df.dtypes == list(expected_types.items())
    assert_same_rows(
        df, [(1, None, True, "7"), (2, 3.5, None, "8"), (3, 4.0, None, "n/k")]
    )


def test_inbox_scoring_reports_unusable_files_and_quarantines_bad_lines(
    spark, odd_dir, tmp_path
):
    scored_df = ingest.csv_inbox_scoring(spark, odd_dir, tmp_path)
    (unusable_file,) = read_csv_folder(tmp_path / "reports" / "unusable_files")
    assert unusable_file["file_name"] == "transactions_test_lacking.csv"
    assert "TRANSACTION_CASHBACK_AMOUNT" in unusable_file["missing_columns"].split()
    sql = f"FROM ({ingest_sql.REJECTED_LINES}) WHERE file_name = 'transactions_test_full.csv'"
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    assert_same_table(quarantine_df.toArrow(), run_sql(odd_dir, sql))
    assert len(read_csv_folder(tmp_path / "scores")) == scored_df.count()


@pytest.mark.parametrize(
    "job", [trees.fraud_scoring_job, trials.perceptron_fit_per_file]
)
def test_csv_and_parquet_inputs_give_same_result(spark, small_dir, csv_dir, job):
    assert_same_rows(job(spark, csv_dir), collect_tuples(job(spark, small_dir)))


def test_bad_value_in_required_column_raises_unless_quarantine_is_enabled(
    spark, tmp_path, session_setting
):
    write_lines(
        tmp_path / "merchants.csv", ["MERCHANT_ID,MCC_CODE", "M1,5411", "M2,groceries"]
    )
    assert DataFolder(spark, tmp_path).table("merchants", "merchant_id").count() == 2
    with pytest.raises(
        InputError, match="merchants.csv, line 3: bad_value in MCC_CODE"
    ):
        DataFolder(spark, tmp_path).table("merchants", "merchant_id", "mcc_code")

    session_setting("spark.txscore.quarantineBadRecords", "true")
    data = DataFolder(spark, tmp_path, Outputs(spark, tmp_path / "output"))
    assert collect_tuples(data.table("merchants", "merchant_id", "mcc_code")) == [
        ("M1", 5411)
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "output" / "quarantine_merchants.parquet")
    )
    assert collect_tuples(quarantine_df) == [
        ("merchants.csv", 3, "M2,groceries", "bad_value", "mcc_code")
    ]


def test_unused_columns_and_float_formatted_ints_do_not_affect_scores(
    spark, small_dir, tmp_path
):
    def reformat_row(row):
        floats = {
            name: float(row[name]) for name in ("mcc_code", "tx_fraud") if row.get(name)
        }
        return {**row, **floats, "is_recurring_transaction": "Y"}

    scored_df = trees.fraud_scoring_job(
        spark, write_as_csv(small_dir, tmp_path, reformat_row)
    )
    assert_same_rows(
        scored_df, collect_tuples(trees.fraud_scoring_job(spark, small_dir))
    )


@pytest.fixture
def undeclared_dir(tmp_path):
    """Write synthetic CSV files with undeclared columns and some intentionally malformed lines."""
    keys = "CUSTOMER_ID,MERCHANT_ID,TERMINAL_ID"
    files = {
        f"{TRAIN}.csv": [
            f"{keys},TX_FRAUD,Risk,staff,Risk",
            "C,M1,T,0,1,x,9",
            'C,"M2",T,1,4,NA',
            "C,NA,T,0,2,y",
        ],
        f"{TEST}_other.csv": [
            f"Risk,,risk,{keys}",
            "1e999,true,,7,M1,T",
            '"open',
            "1,2,3,4,5,6,7",
        ],
        f"{TEST}_keyless.csv": ["CUSTOMER_ID,MERCHANT_ID", "C,M1"],
        f"{TEST}_empty.csv": [keys],
        f"{TEST}_blank.csv": [""],
        "customers.csv": ["CUSTOMER_ID"],
        "merchants.csv": ["MERCHANT_ID,staff,floors", "M1,10,1", "M2,20,3", "M2,NA,3"],
        "terminals.csv": ["TERMINAL_ID,maker", "T,Acme"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "data" / name, lines)
    return tmp_path / "data"


def test_tree_splits_on_undeclared_columns(spark, undeclared_dir, tmp_path):
    def fit_root_split(data_dir, feature):
        nodes_df = trees.tree_fit(spark, data_dir, max_leaves=2, features=(feature,))
        return tuple(
            nodes_df.filter("node_path = 'T'").select("feature", "threshold").first()
        )

    assert fit_root_split(undeclared_dir, "Risk") == ("Risk", 3.0)
    assert fit_root_split(undeclared_dir, "floors") == ("floors", 2.0)
    merchants_df = spark.sql(
        "VALUES ('M1', 0.5), ('M2', 1.5) AS t(merchant_id, rating)"
    )
    merchants_df.write.parquet(str(undeclared_dir / "merchants.parquet"))
    assert fit_root_split(undeclared_dir, "rating") == ("rating", 1.0)


def test_files_without_schema_are_joined_profiled_and_stored(
    spark, undeclared_dir, tmp_path
):
    write_lines(tmp_path / "joined" / "stale", ["from an earlier run"])
    profile_df = ingest.csv_inferred_profile(spark, undeclared_dir, tmp_path)
    stats = {row[:2]: row[2:] for row in collect_tuples(profile_df)}
    train_file = f"{TRAIN}.csv"
    test_file = f"{TEST}_other.csv"
    null_stats = (None,) * 7
    assert stats[train_file, "Risk"] == (
        True,
        4,
        0,
        2.75,
        1.5,
        1.0,
        1.75,
        3.0,
        4.0,
        4.0,
    )
    assert stats[train_file, "staff_x"] == (False, 2, 2, *null_stats)
    assert stats[train_file, "staff_y"][:4] == (True, 2, 2, 15.0)
    assert stats[train_file, "maker"] == (False, 4, 0, *null_stats)
    assert (
        stats[test_file, "Risk"]
        == stats[test_file, "risk"]
        == (True, 0, 1, *null_stats)
    )
    assert len(stats) == 2 * (6 + 3)

    paths = dict(
        collect_tuples(spark.read.parquet(str(tmp_path / "joined_files.parquet")))
    )
    columns = "Risk", "unnamed", "risk_2", "CUSTOMER_ID", "staff"
    joined_df = spark.read.parquet(paths[test_file]).select(*columns)
    assert collect_tuples(joined_df) == [(math.inf, True, None, 7, 10.0)]
    assert not (tmp_path / "joined" / "stale").exists()
    assert [row["line_no"] for row in read_table(tmp_path, "left_out")] == [3, 4]
    reasons = {
        row["reason"] for row in read_csv_folder(tmp_path / "reports" / "set_aside")
    }
    assert reasons == {"lacks TERMINAL_ID", "no records", "no readable header"}


def test_missing_tables_and_columns_raise_clear_errors(spark, tmp_path):
    tables = make_edge_case_tables()
    del tables["terminals"]
    data_dir = write_tables(tmp_path, tables)
    with pytest.raises(InputError, match="neither terminals.parquet nor terminals.csv"):
        trees.fraud_scoring_job(spark, data_dir)

    write_lines(tmp_path / "terminals.csv", ["TERMINAL_ID,x_terminal_id"])
    with pytest.raises(
        MissingColumnsError, match="terminals.csv lacks .*: y_terminal__id"
    ):
        trees.fraud_scoring_job(spark, data_dir)

    spark.range(1).write.parquet(str(tmp_path / "terminals.parquet"))
    with pytest.raises(
        MissingColumnsError, match="terminals lacks needed columns: terminal_id"
    ):
        perceptrons.per_file_evaluation(spark, data_dir)


def test_write_scores_preserves_ids_and_overwrites_previous_output(spark, tmp_path):
    ids = [
        "a,b",
        '"q"',
        " pad ",
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
        "#x",
        "a\\",
        "NA",
        None,
        None,
    ]
    df = create_local_df(
        spark, [(tx_id, 1 / 3) for tx_id in ids], "tx_id string, p double"
    )
    outputs = Outputs(spark, tmp_path)
    outputs.write_scores(df.union(df), "p")
    assert Counter(collect_tuples(outputs.write_scores(df, "p"))) == Counter(
        collect_tuples(df)
    )
    assert [row["TX_ID"] or None for row in read_csv_folder(tmp_path / "scores")] == ids


def test_journal_step_cannot_be_committed_twice(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    journal.write(3, {"note": "é"})
    with pytest.raises(FileExistsError):
        journal.write(3, {})
    assert (journal.steps(), journal.read(3)) == ([3], {"note": "é"})


def test_upserts_are_idempotent_across_crashes_retries_and_compaction(
    spark, tmp_path, monkeypatch
):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(stored_table, "MAX_PARTS", 2)
    schema = "k int, n bigint"
    table = VersionedTable(spark, tmp_path, schema, merge=sum_by_key)
    assert table.read().isEmpty()
    for step in range(4):
        updates_df = create_local_df(spark, [(-1, 1), (step, 1)], schema)
        with crash_at_step(step), pytest.raises(Stopped):
            table.upsert(updates_df, step)
        table.upsert(updates_df, step)
        table.upsert(updates_df, step)
        assert_same_rows(
            table.read(), [(-1, step + 1), *((k, 1) for k in range(step + 1))]
        )


def test_superseded_versions_are_removed_only_by_the_run_that_wrote_them(
    spark, tmp_path
):
    VersionedTable(spark, tmp_path, "id bigint").replace(spark.range(1), 0)
    table = VersionedTable(spark, tmp_path, "id bigint")
    for step in (1, 2, 3):
        table.replace(spark.range(step), step)
    assert table.read().count() == 3
    assert sorted(path.name[:5] for path in tmp_path.glob("step*")) == [
        "step0",
        "step2",
        "step3",
    ]
