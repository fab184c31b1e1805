"""DuckDB SQL equivalents of the `txscore.plans.ingest` jobs, run against the input tables."""

from txscore.functions.csv_fields import MISSING_TOKENS
from txscore.plans.ingest import REQUIRED_COLUMNS
from txscore.plans.shared_sql import enriched, with_tree_scores
from txscore.schema import LABELLED_PAYMENT_SCHEMA, TEST

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_TYPE_PATTERNS = {
    "double": r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *",
    "boolean": r"[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
    "int": r"[01]",
}
_RAW_COLUMNS = ", ".join(
    f"texts[list_position(header, '{name.upper()}')] AS {name}"
    for name in LABELLED_PAYMENT_SCHEMA
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast({name} AS {sql_type}) AS {name}"
    for name, sql_type in LABELLED_PAYMENT_SCHEMA.items()
)
_FIRST_INVALID_COLUMN = " ".join(
    f"WHEN NOT regexp_full_match({name}, '{_TYPE_PATTERNS[sql_type]}') THEN '{name}'"
    for name, sql_type in LABELLED_PAYMENT_SCHEMA.items()
    if sql_type != "string"
)

_PARSED = f"""
    WITH contents AS (
        SELECT *, regexp_replace(line_text, '^\\x{{FEFF}}|\\r$', '', 'g') AS content
        FROM csv_lines WHERE starts_with(file_name, 'transactions_')
    ), split AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
               CASE WHEN regexp_full_match(content, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN [
                   if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(content || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
        FROM contents WHERE content != ''
    ), headers AS (
        SELECT file_name, coalesce(fields, []) AS header
        FROM (SELECT DISTINCT file_name FROM contents)
        LEFT JOIN (SELECT * FROM split WHERE is_header) USING (file_name)
    ), records AS (
        SELECT *, [if(field IN {MISSING_TOKENS}, NULL, field) FOR field IN fields] AS texts,
               CASE WHEN fields IS NULL THEN 'bad_quote'
                    WHEN len(fields) > len(header) THEN 'too_many_fields' END AS fault
        FROM split JOIN headers USING (file_name) WHERE NOT is_header
    ), checked AS (
        SELECT *, CASE WHEN fault IS NOT NULL THEN NULL {_FIRST_INVALID_COLUMN} END AS column_name,
               if(column_name IS NULL, fault, 'bad_value') AS reason
        FROM (SELECT file_name, line_no, line_text, fault, {_RAW_COLUMNS} FROM records)
    ), accepted AS (
        SELECT file_name, line_no, {_TYPED_COLUMNS} FROM checked WHERE reason IS NULL
    )
"""

ACCEPTED_RECORDS = f"{_PARSED} SELECT * FROM accepted"

REJECTED_LINES = f"""{_PARSED}
    SELECT file_name, line_no, line_text, reason, column_name FROM checked WHERE reason IS NOT NULL
"""

INFERRED_TYPES = f"""{_PARSED}
    SELECT file_name, column_no::INT AS column_no, column_name,
           count(text) AS n_present, count(*) - count(text) AS n_missing,
           CASE WHEN bool_and(coalesce(regexp_full_match(text, ' *[+-]?\\d+ *'), false)
                              AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'long'
                WHEN coalesce(bool_and(regexp_full_match(text, '{_TYPE_PATTERNS["double"]}')), true)
                    THEN 'double'
                WHEN bool_and(regexp_full_match(text, '{_TYPE_PATTERNS["boolean"]}')) THEN 'boolean'
                ELSE 'string' END AS inferred_type
    FROM (
        SELECT file_name, column_no, header[column_no] AS column_name, texts[column_no] AS text
        FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM records)
        WHERE fault IS NULL)
    GROUP BY file_name, column_no, column_name
"""

TRAINING_FILE_BATCHES = f"""{_PARSED}
    SELECT file_name, row_number() OVER (ORDER BY file_name)::INT AS batch_no,
           count(line_no) AS n_records,
           count(line_no) FILTER (reason IS NULL) AS n_loaded,
           count(line_no) FILTER (reason IS NULL AND tx_fraud = '1') AS n_fraud
    FROM headers LEFT JOIN checked USING (file_name)
    WHERE starts_with(file_name, 'transactions_train') GROUP BY file_name
"""

MISSING_COLUMNS = _PARSED + " UNION ALL ".join(f"""
    SELECT file_name, '{job}' AS job,
           [name FOR name IN {sorted(map(str.upper, required))} IF NOT list_contains(header, name)]
               AS missing_columns,
           len(missing_columns) = 0 AS usable
    FROM headers WHERE starts_with(file_name, '{prefix}')
    """ for (job, prefix), required in REQUIRED_COLUMNS.items())

_USABLE_TEST_RECORDS = f"""(
    SELECT accepted.* FROM accepted JOIN headers USING (file_name)
    WHERE starts_with(file_name, 'transactions_test')
      AND list_has_all(header, {[name.upper() for name in REQUIRED_COLUMNS["tree", TEST]]})
)"""

INBOX_SCORES = f"""{_PARSED}
    SELECT file_name, line_no, tx_id, p1 AS tx_fraud
    FROM {with_tree_scores(enriched(_USABLE_TEST_RECORDS))}
"""
